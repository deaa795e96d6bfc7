"""Summary statistics for exploratory charts of the cue features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    sequence,
)

from reeltone.frames import small_frame

# Number of histogram bins for each count-based cue.
CUE_BINS = {"excla": 50, "inter": 50, "susp": 50, "wordcount": 100, "n_chars": 100}
# An emoticon category is frequent enough to display when it appears in more than this many reviews.
FREQUENT_THRESHOLD = 10


def mean_label_by_value(labelled: DataFrame, cues: Sequence[str]) -> DataFrame:
    """Return ``cue, cue_value, reviews, mean_label`` for each distinct value of each cue in ``cues``."""
    values = labelled.select("label", *(col(cue).cast("bigint") for cue in cues))
    return (
        values.unpivot("label", list(cues), "cue", "cue_value")
        .groupBy("cue", "cue_value")
        .agg(count("*").alias("reviews"), avg("label").alias("mean_label"))
    )


def mean_label_by_entry(matches: DataFrame, entries: DataFrame, key: str) -> DataFrame:
    """Add each entry's ``reviews`` count and ``mean_label`` from ``matches``, keeping unmatched entries."""
    entry_stats = matches.groupBy(key).agg(
        count("*").alias("reviews"), avg("label").alias("mean_label")
    )
    return entries.join(entry_stats, key, "left").fillna(0, "reviews")


def category_support(labelled: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Compute ``category, reviews, mean_label, frequent`` from each review's array of distinct ``categories``."""
    category_df = small_frame(
        labelled.sparkSession,
        [(category,) for category in categories],
        "category string",
    )
    matches = labelled.select("label", explode_outer("categories").alias("category"))
    return mean_label_by_entry(matches, category_df, "category").withColumn(
        "frequent", col("reviews") > FREQUENT_THRESHOLD
    )


def histograms(
    value_counts: DataFrame, bins: Mapping[str, int] = CUE_BINS
) -> DataFrame:
    """Build equal-width histograms, including empty bins, from the materialized output of ``mean_label_by_value``.

    Bounds are scaled by 2 so that binning uses integer arithmetic even when a
    constant cue's range is widened by 0.5 on both sides.
    """
    counts = value_counts.where(col("cue").isin(*bins))
    bounds = counts.groupBy("cue").agg(F.min("cue_value"), F.max("cue_value")).collect()
    ranges = small_frame(
        counts.sparkSession,
        [
            (
                (cue, bins[cue], 2 * low, 2 * (high - low))
                if low < high
                else (cue, bins[cue], 2 * low - 1, 2)
            )
            for cue, low, high in bounds
        ],
        "cue string, bins int, start bigint, width bigint",
    )
    bin_index = expr(
        "CAST(least(bins * (2 * cue_value - start) DIV width, bins - 1) AS int)"
    )
    bin_counts = (
        counts.join(ranges, "cue")
        .groupBy("cue", bin_index.alias("bin"))
        .agg(F.sum("reviews").alias("n_rows"))
    )
    return (
        ranges.withColumn("bin", explode(sequence(lit(0), col("bins") - 1)))
        .join(bin_counts, ["cue", "bin"], "left")
        .selectExpr(
            "cue",
            "bin",
            "(start + bin * width / bins) / 2 AS bin_start",
            "(start + (bin + 1) * width / bins) / 2 AS bin_end",
            "coalesce(n_rows, 0) AS n_rows",
        )
    )
