"""Readers and writers for line-oriented file formats: labels, feature names and submissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    when,
)

from reeltone.functions.text import replace_in_order
from reeltone.operators.ordering import number_rows
from reeltone.sources.outputs import OutputFolder
from reeltone.sources.tables import read_table

LABEL_FILE_SCHEMA = "doc_id bigint, label double"

# Percent-encode characters that would not round-trip through a line-delimited file.
_LINE_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"), ("\ufeff", "%EF%BB%BF"))


def parse_label_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into a ``label`` and a ``status``: ``ok``, ``missing`` or ``invalid``."""
    line = coalesce("raw_line", lit(""))
    label = regexp_extract(line, r"^\s*([01])(?:\.0)?\s*\z", 1).try_cast("int")
    status = (
        when(label.isNotNull(), "ok")
        .when(line.rlike(r"\S"), "invalid")
        .otherwise("missing")
    )
    return lines_df.withColumns({"label": label, "status": status})


def read_labels(spark: SparkSession, source: str) -> DataFrame:
    """Read ``doc_id, label`` for documents with a valid line in ``label_lines``."""
    parsed_df = parse_label_lines(read_table(spark, source, "label_lines"))
    return parsed_df.where(col("label").isNotNull()).drop("status")


def write_label_file(output: OutputFolder, name: str, labels: DataFrame) -> str:
    """Write ``doc_id,1.0`` or ``doc_id,0.0`` per line."""
    return output.delimited(name, labels.select("doc_id", col("label").cast("double")))


def read_label_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a label file written by ``write_label_file``."""
    labels_df = spark.read.csv(path, schema=LABEL_FILE_SCHEMA, mode="FAILFAST")
    return labels_df.withColumn("label", col("label").cast("int"))


def write_feature_names(
    output: OutputFolder, name: str, features_df: DataFrame, position_col: str
) -> str:
    """Write one escaped ``feature`` name per line, ordered by ``position_col``."""
    return output.lines(
        name, features_df, replace_in_order(col("feature"), _LINE_ESCAPES), position_col
    )


def read_feature_names(spark: SparkSession, path: str) -> DataFrame:
    """Read ``position, feature`` from a feature name file or a folder of part files."""
    lines_df = spark.read.text(path).select(
        "value",
        "_metadata.file_name",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("read_order"),
    )
    numbered_df = number_rows(
        lines_df, ["file_name", "file_block_start", "read_order"], "position"
    )
    unescapes = [(escaped, plain) for plain, escaped in reversed(_LINE_ESCAPES)]
    return numbered_df.select(
        "position", replace_in_order(col("value"), unescapes).alias("feature")
    )


def submission_lines(
    predictions_df: DataFrame, key: str, group_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Add a zero-based ``line_no``, ordered by ``key`` within each group, and the formatted submission ``line``."""
    numbered_df = number_rows(predictions_df, [key], "line_no", group_cols)
    return numbered_df.withColumn(
        "line", format_string("%05d\t%d.0", "line_no", "prediction")
    )


def write_submission(output: OutputFolder, name: str, lines_df: DataFrame) -> str:
    """Write the result of ``submission_lines`` as text."""
    return output.lines(name, lines_df, "line", "line_no")
