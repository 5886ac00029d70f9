-- A lossless conversion returns the documents unchanged.
SELECT doc_id, text, lang, source, n_chars FROM documents
