"""Model explainability jobs: feature contributions and decision tree rules."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, inline, lit, try_divide

from reeltone.frames import nested_literal
from reeltone.models.forest import Forest
from reeltone.models.linear import LinearClassifier
from reeltone.operators.explanation import top_contributions
from reeltone.plans.training.inputs import tf_dataset
from reeltone.plans.training.stack_studies import STACK_COLUMNS, logged_stack
from reeltone.registry import job
from reeltone.sources.outputs import open_output
from reeltone.sources.tables import read_table
from reeltone.storage import materialize

# SQL predicates for the document counts reported per tree node.
_COUNT_CONDITIONS = {
    "fit_docs": "split_name = 'fit'",
    "fit_positive": "split_name = 'fit' AND label = 1",
    "holdout_docs": "split_name = 'holdout'",
    "holdout_positive": "split_name = 'holdout' AND label = 1",
}


def _explain_predictions(
    spark: SparkSession, source: str, cost: float, phrases: int
) -> DataFrame:
    dataset = tf_dataset(spark, source)
    weights = LinearClassifier("logistic", "l2", cost).fit(dataset).weights
    coefficients = pa.table(
        {"column": np.arange(dataset.n_columns), "coefficient": weights[:-1]}
    )
    columns = dataset.columns.join(
        spark.createDataFrame(coefficients, "column bigint, coefficient double"),
        "column",
    )
    named_coefficients = materialize(
        columns.join(read_table(spark, source, "feature_names"), "col_id", "left")
    )
    scoring_df = dataset.examples.rows.where(
        (col("split_name") != "fit") & lit(dataset.examples.has_both_classes)
    )
    rows = scoring_df.select("row_id", "split_name")
    cells = scoring_df.select("row_id", "split_name", inline("tf"))
    return top_contributions(
        rows, cells, named_coefficients, float(weights[-1]), phrases
    ).selectExpr(
        "row_id",
        "rank",
        "split_name",
        "col_id",
        "feature",
        "contribution",
        "1 / (1 + exp(-score)) AS p1",
    )


@job
def explain_predictions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cost: float = 1.0,
    phrases: int = 10,
) -> DataFrame:
    """Return the n-grams that contribute most to each holdout and test row's ``logistic_regression_l2`` score.

    A positive ``contribution`` favours the positive class. Rank 0 combines the intercept and all remaining n-grams,
    so a row's contributions sum to the log odds of its ``p1``. The result is empty unless the fit split contains
    both classes. Writes ``explanations``.
    """
    out = open_output(spark, source, output, "explain_predictions", (cost, phrases))
    return out.stage(
        "explanations", lambda: _explain_predictions(spark, source, cost, phrases)
    )


def _tree_nodes(spark: SparkSession, source: str, learner: Forest) -> DataFrame:
    dataset = logged_stack(spark, source)
    tree = learner.fit(dataset)
    count_exprs = (
        count_if(expr(condition)).alias(name)
        for name, condition in _COUNT_CONDITIONS.items()
    )
    leaves = (
        tree.leaves(dataset)
        .where(lit(dataset.examples.n_training > 0))
        .groupBy("path")
        .agg(*count_exprs)
    )
    path_prefixes = expr(
        "explode(transform(sequence(1, length(path)), depth -> left(path, depth)))"
    )
    nodes = (
        leaves.withColumn("path", path_prefixes)
        .groupBy("path")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_CONDITIONS))
    )
    return nodes.join(tree.splits(spark), "path", "left").select(
        "path",
        nested_literal(STACK_COLUMNS, "array<string>")[col("column")].alias("feature"),
        "cut",
        *_COUNT_CONDITIONS,
        expr("int(2 * fit_positive > fit_docs) AS prediction"),
    )


@job
def stack_tree_rules(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    depth: int = 0,
    leaf_rows: int = 1,
) -> DataFrame:
    """Fit a decision tree on the scoring log's 43 stacking features and return its nodes as decision rules.

    A node's ``path`` starts with T for the root, followed by L where ``feature`` <= ``cut`` and R otherwise. Both
    columns are null for leaves. Ties between splits go to the earlier column, then the lower threshold. A ``depth``
    of 0 means unlimited. Comparing the fit and holdout counts shows which rules overfit.
    Writes ``nodes`` and the holdout ``accuracy``.
    """
    learner = Forest.single_tree(max_depth=depth, min_leaf_rows=leaf_rows)
    out = open_output(spark, source, output, "stack_tree_rules", learner)
    nodes = out.stage("nodes", lambda: _tree_nodes(spark, source, learner))
    n_correct = F.sum(
        expr("if(prediction = 1, holdout_positive, holdout_docs - holdout_positive)")
    )
    out.report(
        "accuracy",
        nodes.where("cut IS NULL").agg(
            try_divide(n_correct, F.sum("holdout_docs")).alias("accuracy")
        ),
    )
    return nodes
