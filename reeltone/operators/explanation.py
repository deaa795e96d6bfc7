"""Decompose a linear model's scores into per-feature contributions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, when

from reeltone.operators.joins import join_lookup


def top_contributions(
    rows: DataFrame, cells: DataFrame, features: DataFrame, intercept: float, k: int
) -> DataFrame:
    """Return each row's top ``k`` cells by absolute contribution, ranked from 1, breaking ties by lowest ``col_id``.

    ``cells`` has the columns of ``rows`` plus ``col_id, weight``. ``features`` is a materialized table of ``col_id,
    feature, coefficient, n_cells``. Every row also gets a rank 0 that combines the intercept and all remaining cells,
    so its contributions sum to its ``score``. The cells are shuffled once, by ``row_id``.
    """
    joined = join_lookup(
        cells.where("weight <> 0"),
        features,
        ["col_id"],
        ["feature", "coefficient"],
        uses="n_cells",
    )
    terms = joined.selectExpr(
        *rows.columns, "col_id", "feature", "weight * coefficient AS contribution"
    )
    terms = terms.unionByName(
        rows.withColumn("contribution", lit(intercept)), allowMissingColumns=True
    )
    row_window = Window.partitionBy("row_id")
    is_cell = col("col_id").isNotNull()
    rank = row_number().over(
        row_window.orderBy(is_cell.desc(), F.abs("contribution").desc(), "col_id")
    )
    ranked = terms.withColumn("rank", when(is_cell & (rank <= k), rank).otherwise(0))
    feature_aggs = (
        F.max(when(col("rank") > 0, col(name))).alias(name)
        for name in ("col_id", "feature")
    )
    summed = ranked.groupBy(*rows.columns, "rank").agg(
        *feature_aggs, F.sum("contribution").alias("contribution")
    )
    return summed.withColumn("score", F.sum("contribution").over(row_window))
