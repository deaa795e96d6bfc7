-- Equal-width histograms of the five counted cues over the labelled matrix rows.
WITH amounts AS (
    UNPIVOT (SELECT excla, inter, susp, wordcount, n_chars FROM matrix_rows WHERE label IS NOT NULL)
    ON COLUMNS(*) INTO NAME cue VALUE amount
), ranges AS (
    SELECT cue, CASE WHEN cue IN ('wordcount', 'n_chars') THEN 100 ELSE 50 END AS bins,
        min(amount) - (min(amount) = max(amount))::INT / 2 AS lo,
        max(amount) + (min(amount) = max(amount))::INT / 2 AS hi
    FROM amounts
    GROUP BY cue
), filled AS (
    SELECT cue, least(floor(bins * (amount - lo) / (hi - lo)), bins - 1)::BIGINT AS bin, count(*) AS n_rows
    FROM amounts JOIN ranges USING (cue)
    GROUP BY ALL
)
SELECT cue, bin::INT AS bin, lo + bin * (hi - lo) / bins AS bin_start, lo + (bin + 1) * (hi - lo) / bins AS bin_end,
    coalesce(n_rows, 0) AS n_rows
FROM (SELECT *, unnest(range(bins)) AS bin FROM ranges) LEFT JOIN filled USING (cue, bin)
