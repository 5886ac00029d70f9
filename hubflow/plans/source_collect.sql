-- Documents, pages and benchmark items with their origin.
SELECT 'documents' AS origin, doc_id AS origin_id, text, lang, CAST(NULL AS VARCHAR) AS url FROM documents
UNION ALL SELECT 'pages', page_id, html, NULL, url FROM pages
UNION ALL SELECT 'benchmark', item_id, text, NULL, NULL FROM benchmark
