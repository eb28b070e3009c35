"""Compact JSON Lines responses from the landing directory into a Parquet log partitioned by entity and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.keyed import anti_join
from ledgerloom.operators.paging import ATTEMPT_KEYS
from ledgerloom.schemas import FETCH_LOG, TEXT, layout
from ledgerloom.sources.fetch_log import LOG_TABLE, append_attempts
from ledgerloom.sources.target import REJECTS, ROWS, Change, Target
from ledgerloom.streaming.runner import AVAILABLE_NOW, Schedule, commit_batches
from ledgerloom.workspace import cached

_REQUIRED_COLUMNS = [name for name in FETCH_LOG.names if name != "body"]


def check_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` with the fetch log schema, and set ``reason`` if it is malformed, incomplete or out of range."""
    options = {"columnNameOfCorruptRecord": "corrupt", "allowSingleQuotes": "false"}
    parsed_df = lines.select(
        "*",
        F.inline(
            F.array(F.from_json("line", layout(FETCH_LOG, corrupt=TEXT), options))
        ),
    )
    missing_value_expr = " OR ".join(f"{name} IS NULL" for name in _REQUIRED_COLUMNS)
    return parsed_df.selectExpr(
        "* EXCEPT (corrupt)",
        f"""CASE WHEN corrupt IS NOT NULL THEN 'bad_line'
                 WHEN {missing_value_expr} OR entity = '' THEN 'missing_value'
                 WHEN page < 1 OR attempt < 1 THEN 'out_of_range' END AS reason""",
    )


def ingest_lines(lines: DataFrame, change: Change) -> None:
    """Deduplicate the attempts in ``lines`` and append those not yet logged. Invalid lines go to ``rejects``.

    Duplicates of an attempt share its timestamp, so only the date range of ``lines`` is scanned for existing ones.
    """
    checked_df = check_lines(lines.filter("trim(line) != ''")).withColumn(
        "line", F.expr("IF(reason IS NULL, NULL, line)")
    )
    with cached(checked_df):
        invalid_df = checked_df.filter("reason IS NOT NULL").select(
            *lines.columns, "reason"
        )
        rejected_count = change.append(
            anti_join(
                invalid_df, change.read(REJECTS, invalid_df.schema), lines.columns
            ),
            REJECTS,
        )
        attempts_df = checked_df.filter("reason IS NULL").select(FETCH_LOG.names)
        first_day, last_day = attempts_df.selectExpr(
            "to_date(min(fetched_at))", "to_date(max(fetched_at))"
        ).first()
        existing_df = change.read(ROWS, LOG_TABLE).filter(
            F.col("day").between(first_day, last_day)
        )
        new_df = attempts_df.dropDuplicates(list(ATTEMPT_KEYS)).join(
            existing_df, list(ATTEMPT_KEYS), "left_anti"
        )
        change.report(
            attempts_added=append_attempts(change, new_df),
            lines_rejected=rejected_count,
        )


def ingest_landed_files(
    spark: SparkSession,
    landing_dir: str,
    log_target: Target,
    config: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Recursively ingest the JSON Lines files under ``landing_dir`` into ``log_target``. No file is read twice."""
    log_target.declare(LOG_TABLE)
    raw_df = spark.readStream.option("recursiveFileLookup", "true").text(
        str(landing_dir)
    )
    return commit_batches(
        raw_df.selectExpr("_metadata.file_path AS file", "value AS line"),
        log_target,
        ingest_lines,
        config,
    )
