-- A quarter of the labelled reviews is held out by a hash of their id.
SELECT review_id, (folder = 'pos')::INT AS label,
    CASE WHEN ('0x' || left(md5('42:' || review_id), 8))::BIGINT % 4 = 0 THEN 'holdout' ELSE 'fit' END AS split_name
FROM review_files
WHERE folder IN ('pos', 'neg')
