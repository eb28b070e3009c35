"""Output targets for jobs."""

from pyspark.sql import SparkSession

from ledgerloom.operators.entities import Entity
from ledgerloom.schemas import TABLES
from ledgerloom.sources.fetch_log import append_attempts
from ledgerloom.sources.files import Folder
from ledgerloom.sources.tables import read_table, table_path
from ledgerloom.sources.target import ROWS, Target
from ledgerloom.workspace import new_folder


def open_output_target(spark: SparkSession, out_dir: str | None, name: str) -> Target:
    """Return the target ``name`` under ``out_dir``, or a new one in the shared workspace if ``out_dir`` is unset."""
    return Target(spark, f"{out_dir}/{name}" if out_dir else new_folder(spark, name))


def staging(
    spark: SparkSession, data_dir: str, out_dir: str | None, entity: Entity
) -> Target:
    """Return the entity's staging target. A new target is seeded from the table in ``data_dir``, if it exists."""
    name = entity.staging_table
    return open_output_target(spark, out_dir, name).start_from(
        table_path(data_dir, name), TABLES[name]
    )


def fetch_log(spark: SparkSession, data_dir: str) -> Target:
    """Return the fetch log in ``data_dir`` as a target.

    The target shadows any plain table of the same name, so a new target first imports that table's rows.
    """
    log = open_output_target(spark, data_dir, "fetch_log")
    with log.begin() as transaction:
        if (
            not transaction.has(ROWS)
            and Folder(spark, table_path(data_dir, "fetch_log")).exists()
        ):
            append_attempts(transaction, read_table(spark, data_dir, "fetch_log"))
    return log
