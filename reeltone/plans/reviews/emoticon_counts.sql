-- Each review's occurrences of the symbols of each emoticon category.
WITH symbols AS (
    SELECT DISTINCT category, symbol FROM emoticons WHERE symbol <> ''
)
SELECT review_id, category, sum(len(string_split(text, symbol)) - 1)::INT AS occurrences,
    bool_or(list_contains(regexp_extract_all(text, '[^\t-\r\x{85}\p{Z}]+'), symbol)) AS whole_word
FROM review_files JOIN symbols ON contains(text, symbol)
GROUP BY review_id, category
