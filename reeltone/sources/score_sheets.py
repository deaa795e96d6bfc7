"""Manually maintained accuracy sheets: a header of preprocessing stages, then one record per model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    split,
    trim,
    when,
)

from reeltone.operators.ordering import number_rows
from reeltone.sources.folders import list_source_files, with_texts
from reeltone.sources.tables import has_table, read_table

# Short name used in reports for the second-to-last stage, which has a verbose header in the sheets.
FULL_BASE_STAGE = "full base"


def read_sheets(spark: SparkSession, source: str) -> DataFrame:
    """Read ``sheet_id, raw_text`` from the ``score_sheets`` table.

    If that table is missing, read one sheet per file under ``<source>/score_sheets``, falling back
    to ``source`` itself.
    """
    if has_table(spark, source, "score_sheets"):
        return read_table(spark, source, "score_sheets")
    files_df = number_rows(
        list_source_files(spark, source, "score_sheets"), ["path"], "sheet_id"
    )
    return with_texts(files_df, source).select(
        "sheet_id", col("text").alias("raw_text")
    )


def parse_sheet_cells(sheets_df: DataFrame) -> DataFrame:
    """Return one row per sheet, model record and stage, with the raw ``cell`` and its parsed ``accuracy``.

    ``accuracy`` is null unless the cell is a plain decimal number between 0 and 1.
    """
    records_df = sheets_df.select(
        "sheet_id", regexp_extract_all("raw_text", lit(r"[^\r\n]+"), 0).alias("records")
    )
    with_header_df = records_df.select(
        "*", split(get("records", 0), ";").alias("header")
    )
    models_df = (
        with_header_df.select(
            "sheet_id",
            "header",
            posexplode_outer("records").alias("record_no", "record"),
        )
        .where(col("record_no") > 0)
        .withColumn("fields", split("record", ";"))
    )
    stages_df = models_df.select(
        "*", posexplode("header").alias("stage_no", "stage")
    ).where(col("stage_no") > 0)
    cell = trim(get("fields", "stage_no"))
    numeric_value = when(cell.rlike(r"^[0-9]+(\.[0-9]+)?\z"), cell.try_cast("double"))
    is_full_base = col("stage_no") == size("header") - 2
    return stages_df.select(
        "sheet_id",
        "record_no",
        "stage_no",
        trim(get("fields", 0)).alias("model"),
        when(is_full_base, FULL_BASE_STAGE).otherwise(trim("stage")).alias("stage"),
        when(numeric_value <= 1, numeric_value).alias("accuracy"),
        cell.alias("cell"),
    )
