"""Jobs that report what the paginated extracts fetched, accepted and missed."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import archive, paging
from ledgerloom.operators.paging import MAX_RETRIES
from ledgerloom.plans.outputs import open_output_target
from ledgerloom.quality import extracts
from ledgerloom.sources.tables import read_table


def accepted_pages(
    spark: SparkSession, data_dir: str, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """List each extract's accepted pages: those before its first failed, empty or missing page."""
    return paging.accepted_pages(read_table(spark, data_dir, "fetch_log"), max_retries)


def scan_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all records from successful responses, with their lineage, to a table partitioned by entity."""
    target = open_output_target(spark, out_dir, "raw_records")
    archive.archive_records(read_table(spark, data_dir, "fetch_log"), target)
    return target.read().select(*paging.ATTEMPT_KEYS, "pos", "kind", "raw_id", "doc")


def extract_outcomes(
    spark: SparkSession, data_dir: str, max_retries: int = MAX_RETRIES
) -> DataFrame:
    """Report each extract's stop reason, resume point and time spent waiting on throttling."""
    return extracts.extract_outcomes(
        read_table(spark, data_dir, "fetch_log"), max_retries
    )


def page_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each extract's progress as the cumulative record count after every accepted page."""
    return extracts.page_running_total(accepted_pages(spark, data_dir))


def first_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records each extract would miss if it fetched only the first page."""
    return extracts.first_page_shortfall(read_table(spark, data_dir, "fetch_log"))


def pagination_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extracts with duplicate or missing records by comparing the ids received with the declared total."""
    return extracts.pagination_completeness(read_table(spark, data_dir, "fetch_log"))


def throttle_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which the source API throttled requests, across all runs that share its quota."""
    return extracts.throttle_episodes(read_table(spark, data_dir, "fetch_log"))
