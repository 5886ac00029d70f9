-- One row per distinct non-NULL text: keeper, copies, bytes and bytes saved.
SELECT min(doc_id) AS keeper_doc_id, count(*) AS copies, any_value(strlen(text)) AS bytes,
       any_value(strlen(text)) * (count(*) - 1) AS saved_bytes
FROM documents WHERE text IS NOT NULL GROUP BY text
