-- Fixed dictionary, changeable dictionary, then the upper-case scorer; first flag wins.
WITH m AS (
    SELECT * FROM model_requests QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), c AS (
    SELECT record_id, content, lower(content) AS low FROM m WHERE role IN ('user', 'assistant') AND content IS NOT NULL
), t(stage, term) AS (
    VALUES ('fixed', 'trash'), ('fixed', 'clown'), ('fixed', 'idiot'), ('fixed', 'scum'), ('fixed', 'worthless'),
           ('custom', 'moron'), ('custom', 'pathetic'), ('custom', 'loser'), ('custom', 'stupid'), ('custom', 'disgusting')
), hit AS (
    SELECT c.record_id, t.stage, arg_min(t.term, (instr(c.low, t.term), t.term)) AS term
    FROM c JOIN t ON instr(c.low, t.term) > 0 GROUP BY 1, 2
), s AS (
    SELECT record_id, length(regexp_replace(content, '\P{L}', '', 'g')) AS letters,
           length(regexp_replace(content, '\P{Lu}', '', 'g')) AS upper FROM c
)
SELECT c.record_id,
       CASE WHEN f.term IS NOT NULL OR u.term IS NOT NULL OR (s.letters >= 10 AND s.upper * 2 > s.letters) THEN 'block' ELSE 'pass' END AS verdict,
       CASE WHEN f.term IS NOT NULL THEN 'fixed' WHEN u.term IS NOT NULL THEN 'custom'
            WHEN s.letters >= 10 AND s.upper * 2 > s.letters THEN 'scorer' END AS stage,
       coalesce(f.term, u.term) AS term
FROM c JOIN s USING (record_id)
LEFT JOIN hit f ON f.record_id = c.record_id AND f.stage = 'fixed'
LEFT JOIN hit u ON u.record_id = c.record_id AND u.stage = 'custom'
