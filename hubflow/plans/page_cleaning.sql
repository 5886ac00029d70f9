-- Pages with markup stripped, white space collapsed, e-mails masked and length checked.
WITH s AS (
    SELECT page_id,
           regexp_replace(
               trim(regexp_replace(regexp_replace(html, '<[^>]*>', '', 'g'),
                                   '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' '),
               '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}', '[EMAIL]', 'g') AS t
    FROM pages
)
SELECT page_id, CASE WHEN t IS NOT NULL AND length(t) BETWEEN 50 AND 100000 THEN t END AS clean_text,
       CASE WHEN t IS NULL THEN 'strip_markup' WHEN length(t) < 50 OR length(t) > 100000 THEN 'length_bounds' END AS rejected_by
FROM s
