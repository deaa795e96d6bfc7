-- Marks, characters, words and ellipses in each raw text.
SELECT review_id,
    (len(string_split(text, '!')) - 1)::INT AS excla,
    (len(string_split(text, '?')) - 1)::INT AS inter,
    length(text)::INT AS n_chars,
    len(regexp_extract_all(text, '[^\t-\r\x{85}\p{Z}]+'))::INT AS wordcount,
    (len(string_split(text, '...')) - 1)::INT AS susp
FROM (SELECT review_id, coalesce(text, '') AS text FROM review_files)
