"""Write-once output folders that let an interrupted batch job resume from its completed outputs."""

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltone import storage
from reeltone.session import map_concurrently
from reeltone.sources import manifests
from reeltone.sources.folders import InputFolder

MANIFEST = "_input/manifest"

_OWNER_PREFIX = "_job-"
_MAX_LOGGED_ROWS = 200
_MAX_REPORTED_CHANGES = 3

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputFolder:
    """A job's named outputs. Each is committed atomically and never rewritten."""

    spark: SparkSession
    location: str

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the named output has been committed."""
        return storage.exists(self.spark, self.path(name))

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table partitioned by ``partition_by`` and read it back."""
        storage.write_atomically(
            self.spark, self.path(name), df.write.partitionBy(*partition_by).parquet
        )
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .selectExpr(*df.columns)
        )

    def tables(self, **dfs: DataFrame) -> list[DataFrame]:
        """Write several tables concurrently and read them back in the order given."""
        return map_concurrently(
            self.spark, lambda name: self.table(name, dfs[name]), dfs
        )

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a small table with ``table`` and log a preview of its rows."""
        report_df = self.table(name, df)
        if _log.isEnabledFor(logging.INFO):
            preview = (
                report_df.orderBy(report_df.columns).limit(_MAX_LOGGED_ROWS).toPandas()
            )
            _log.info("%s\n%s", name, preview.to_string(index=False))
        return report_df

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build, write and read back a table, skipping ``build`` if an earlier run already committed it."""
        storage.write_atomically(
            self.spark,
            self.path(name),
            lambda staging_path: build().write.parquet(staging_path),
        )
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read a table committed by ``stage``."""
        return self.spark.read.parquet(self.path(name))

    def lines(self, name: str, df: DataFrame, line: Column | str, order_by: str) -> str:
        """Write UTF-8 text. Reading the part files in name order yields the lines sorted by ``order_by``."""
        lines_df = df.select(
            order_by, col(line) if isinstance(line, str) else line
        ).toDF("place", "line")
        storage.write_atomically(
            self.spark,
            self.path(name),
            lines_df.orderBy("place").select("line").write.text,
        )
        return self.path(name)

    def delimited(self, name: str, df: DataFrame) -> str:
        """Write CSV without a header."""
        storage.write_atomically(self.spark, self.path(name), df.write.csv)
        return self.path(name)


def open_output(
    spark: SparkSession,
    source: str,
    location: str | None,
    job: str,
    settings: object = None,
) -> OutputFolder:
    """Reserve ``location`` for a run of ``job`` on ``source``, defaulting to scratch space.

    The location must be new, empty, or written by the same job with the same input files and
    ``settings``, in which case the earlier run is resumed. Any other location is rejected, so
    results from different inputs are never mixed and existing files are never overwritten. The
    ``MANIFEST`` table records the input files present at the start of the run.
    """
    if location is None:
        return OutputFolder(spark, storage.scratch_path(spark, job))
    location = str(location).rstrip("/")
    if f"{storage.as_uri(spark, location)}/".startswith(
        f"{storage.as_uri(spark, source)}/"
    ):
        raise ValueError("the output location must lie outside the input folder")
    output = OutputFolder(spark, location)
    manifest_df = InputFolder(source).manifest(spark)
    fingerprint = hashlib.sha256(
        repr((manifests.digest(manifest_df), settings)).encode()
    ).hexdigest()[:16]
    owner_marker = f"{_OWNER_PREFIX}{job}-{fingerprint}"
    existing_names = storage.list_child_names(spark, location)
    if not existing_names:
        storage.write_bytes(spark, output.path(owner_marker), b"")
    elif owner_marker not in existing_names:
        reasons = _describe_changed_files(output, manifest_df)
        raise FileExistsError(
            f"{location} holds something other than {job}'s output for this input{reasons}"
        )
    storage.write_atomically(spark, output.path(MANIFEST), manifest_df.write.parquet)
    return output


def _describe_changed_files(output: OutputFolder, manifest_df: DataFrame) -> str:
    if not output.has(MANIFEST):
        return ""
    changes = (
        manifests.diff_manifests(output.read(MANIFEST), manifest_df)
        .orderBy("path")
        .take(_MAX_REPORTED_CHANGES)
    )
    return "".join(f"; {path} was {change}" for path, change in changes)
