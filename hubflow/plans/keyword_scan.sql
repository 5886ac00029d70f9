-- Dictionary terms contained in each message, case-insensitively.
WITH m AS (
    SELECT * FROM model_requests QUALIFY row_number() OVER (PARTITION BY record_id) = 1
), t(term) AS (
    VALUES ('trash'), ('clown'), ('idiot'), ('scum'), ('worthless'), ('moron'), ('pathetic'), ('loser'), ('stupid'), ('disgusting')
), h AS (
    SELECT m.record_id, any_value(m.role) AS role, list_sort(list(t.term)) AS hits
    FROM m JOIN t ON contains(lower(m.content), t.term) GROUP BY m.record_id
)
SELECT record_id, role, hits, CAST(len(hits) AS INTEGER) AS hit_count FROM h
