-- Documents come back from CSV unchanged.
SELECT doc_id, text, lang, source, n_chars FROM documents
