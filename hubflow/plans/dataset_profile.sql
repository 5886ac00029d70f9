-- Rows, NULLs, distinct values, minimum and maximum per column of documents.
SELECT 'doc_id' AS column_name, count(*) AS rows, count(*) - count(doc_id) AS nulls, count(DISTINCT doc_id) AS distinct_values,
       CAST(min(doc_id) AS VARCHAR) AS min_value, CAST(max(doc_id) AS VARCHAR) AS max_value FROM documents
UNION ALL SELECT 'text', count(*), count(*) - count(text), count(DISTINCT text), min(text), max(text) FROM documents
UNION ALL SELECT 'lang', count(*), count(*) - count(lang), count(DISTINCT lang), min(lang), max(lang) FROM documents
UNION ALL SELECT 'source', count(*), count(*) - count(source), count(DISTINCT source), min(source), max(source) FROM documents
UNION ALL SELECT 'n_chars', count(*), count(*) - count(n_chars), count(DISTINCT n_chars),
                 CAST(min(n_chars) AS VARCHAR), CAST(max(n_chars) AS VARCHAR) FROM documents
