-- Each .pdf file (any letter case) once, tagged by kind.
SELECT path, modification_time, length, content,
       CASE WHEN starts_with(path, 'landing/contracts/') THEN 'contract'
            WHEN starts_with(path, 'landing/invoices/') THEN 'invoice' ELSE 'other' END AS doc_kind,
       length > 0 AS has_content
FROM (SELECT DISTINCT ON (path) * FROM doc_files ORDER BY path)
WHERE lower(path) LIKE '%.pdf'
