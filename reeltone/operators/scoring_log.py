"""Extract the latest predictions from a scoring log that contains duplicates, rescored documents and failures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, when

# Base model outputs used as features by the stacking layer: a model's predicted class or, with the
# ``_p0`` suffix, its class-0 probability.
MODEL_OUTPUTS = (
    "lr_tf_p0",
    "lr_tw_p0",
    "sgd_tf",
    "sgd_tw",
    "svc_tf",
    "svc_tw",
    "mnb_tf",
    "mnb_tf_p0",
    "trees_tf",
    "trees_tf_p0",
    "trees_tw",
    "trees_tw_p0",
    "ada_tf",
    "ada_tf_p0",
    "ada_tw",
    "ada_tw_p0",
)


def _has_probability() -> Column:
    return col("p0").between(0.0, 1.0)


def current_predictions(log: DataFrame) -> DataFrame:
    """Return the latest successful prediction per document and model; a ``p0`` outside [0, 1] becomes null."""
    return (
        log.where(col("prediction").isNotNull())
        .groupBy("doc_id", "model")
        .agg(
            max_by("prediction", "scored_at").alias("prediction"),
            max_by(when(_has_probability(), col("p0")), "scored_at").alias("p0"),
            F.max("scored_at").alias("scored_at"),
        )
    )


def get_latest_probabilities(log: DataFrame) -> DataFrame:
    """Return the latest valid ``p0`` per document and model, regardless of the logged prediction."""
    return (
        log.where(_has_probability())
        .groupBy("doc_id", "model")
        .agg(max_by("p0", "scored_at").alias("p0"))
    )


def pivot_outputs(
    predictions: DataFrame, key: str, outputs: Sequence[str]
) -> DataFrame:
    """Pivot to one row per ``key`` with a column for each of ``outputs``, named as in ``MODEL_OUTPUTS``."""
    model_by_output = {output: output.removesuffix("_p0") for output in outputs}
    agg_exprs = (
        expr(
            f"max({'prediction' if output == model else 'p0'}) FILTER (WHERE model = '{model}') AS {output}"
        )
        for output, model in model_by_output.items()
    )
    return (
        predictions.where(col("model").isin(*sorted(set(model_by_output.values()))))
        .groupBy(key)
        .agg(*agg_exprs)
    )
