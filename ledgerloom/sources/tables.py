"""Read the input tables from a data directory."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.lines import SOURCE_KEY, current_lines
from ledgerloom.schemas import TABLES
from ledgerloom.sources.target import ROWS, Target

MONTHLY_LINES = "monthly_lines"


def table_path(data_dir: str, name: str) -> str:
    """Return the plain Parquet path of table ``name``, which may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    A target written by a job at ``<data_dir>/<name>`` takes precedence over plain Parquet, so jobs that share an
    input and output directory read each other's commits. Its partition columns are retained for partition pruning.
    """
    snapshot = Target(spark, f"{data_dir}/{name}").begin()
    if snapshot.has(ROWS):
        return snapshot.read().select(
            *dict.fromkeys([*TABLES[name].names, *snapshot.partition_columns()])
        )
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def table_version(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return a fingerprint of the target's current snapshot, or None for plain Parquet, whose changes are untracked."""
    snapshot = Target(spark, f"{data_dir}/{name}").begin()
    return (
        hashlib.sha256(repr(snapshot.paths()).encode()).hexdigest()
        if snapshot.has(ROWS)
        else None
    )


def read_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``columns`` of the staged invoice lines that reports include; see :func:`current_lines`.

    If ``monthly_lines`` is up to date, it is read instead, which avoids a shuffle and scans only these columns.
    """
    version = table_version(spark, data_dir, "stg_invoices")
    if (
        version
        and (
            monthly_snapshot := Target(spark, f"{data_dir}/{MONTHLY_LINES}").begin()
        ).marks.get(SOURCE_KEY)
        == version
    ):
        return (
            monthly_snapshot.read()
            .withColumnRenamed("invoice_day", "day")
            .select(*columns)
        )
    return current_lines(read_table(spark, data_dir, "stg_invoices"), *columns)
