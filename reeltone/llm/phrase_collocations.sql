WITH pieces AS (
    SELECT
        coalesce(lang, 'und') AS lang,
        unnest(regexp_split_to_array(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS piece
    FROM documents
), spans AS (
    SELECT lang, words, n_words, unnest(range(1, len(words) - n_words + 2)) AS start
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words, unnest([1, 2, 3, 4]) AS n_words FROM pieces)
), counts AS (
    SELECT lang, words[start : start + n_words - 1] AS words, count(*) AS f FROM spans GROUP BY ALL
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang
), candidates AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a FROM counts WHERE len(words) > 1 AND f >= 30
), scored AS (
    SELECT cut.lang, phrase, a, head.f AS l, rest.f AS r, (2000000 * a::HUGEINT // (l::HUGEINT + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) AS cut
    JOIN counts AS head ON head.lang = cut.lang AND head.words = cut.words[:k]
    JOIN counts AS rest ON rest.lang = cut.lang AND rest.words = cut.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cut.lang, phrase ORDER BY score, k) = 1
)
SELECT
    lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
WHERE NOT EXISTS (
    SELECT 1 FROM candidates AS longer
    WHERE longer.lang = scored.lang AND longer.phrase <> scored.phrase AND 100 * longer.a >= 80 * scored.a
        AND contains(' ' || longer.phrase || ' ', ' ' || scored.phrase || ' ')
)
QUALIFY rank <= 2000
