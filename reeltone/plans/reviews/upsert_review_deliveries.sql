-- The newest delivery of every file.
SELECT folder, file_name, review_id, modified_at,
    CASE folder WHEN 'pos' THEN 1 WHEN 'neg' THEN 0 END AS label, text
FROM review_files
WHERE folder IN ('pos', 'neg', 'test')
QUALIFY row_number() OVER (PARTITION BY folder, file_name ORDER BY modified_at DESC, review_id DESC) = 1
