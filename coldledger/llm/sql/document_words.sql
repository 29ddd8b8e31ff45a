SELECT doc_id, row_number() OVER () AS row_no,
       regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
FROM (SELECT doc_id, text FROM documents ORDER BY ALL)
