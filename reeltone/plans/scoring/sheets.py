"""Jobs that parse manually maintained sheets of accuracy by model and preprocessing stage into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from reeltone.registry import job
from reeltone.sources.outputs import open_output
from reeltone.sources.score_sheets import read_sheets, parse_sheet_cells


@job
def unpivot_score_sheets(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Unpivot the sheets to one row per sheet, model and stage, writing invalid cells to ``rejected_cells``.

    Manually recorded accuracies can then be queried like any other table.
    """
    out = open_output(spark, source, output, "unpivot_score_sheets")
    cells = parse_sheet_cells(read_sheets(spark, source))
    out.table(
        "rejected_cells",
        cells.where(col("accuracy").isNull() & (col("cell") != "")).drop("accuracy"),
    )
    return cells.drop("cell")


@job
def best_stage_per_model(spark: SparkSession, source: str) -> DataFrame:
    """Find the earliest stage with the highest accuracy for each sheet and model.

    More preprocessing does not always improve accuracy, and this shows where to stop.
    """
    valid_scores = parse_sheet_cells(read_sheets(spark, source)).where(
        col("accuracy").isNotNull() & (col("model") != "")
    )
    best_stage = max_by(
        struct("stage_no", "stage"), struct("accuracy", -col("stage_no"))
    )
    return (
        valid_scores.groupBy("sheet_id", "model")
        .agg(
            best_stage.alias("best"),
            F.max("accuracy").alias("best_accuracy"),
            count("*").alias("scores"),
        )
        .select("sheet_id", "model", "best.*", "best_accuracy", "scores")
    )
