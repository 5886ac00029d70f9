-- Labels per document, NULL and unlabelled where none matches.
SELECT d.doc_id, l.quality, l.toxic, l.doc_id IS NOT NULL AS labelled
FROM documents d LEFT JOIN labels l ON l.doc_id = d.doc_id
