"""Read a landing directory as a stream, and commit each micro-batch to a target exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerloom.session import SHUFFLE_PARTITIONS, shuffle_partitions, unless_set
from ledgerloom.sources.target import Change, Target

# Records may arrive arbitrarily late, so state never expires. It must be stored on disk, not on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Schedule:
    """Trigger and checkpoint settings for a stream.

    The stream triggers every ``interval``, such as ``"1 minute"``; by default it processes all available files and
    stops. ``checkpoint`` is the checkpoint location, which defaults to a directory inside the target.
    """

    interval: str | None = None
    checkpoint: str | None = None


AVAILABLE_NOW = Schedule()


def read_landing(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``path``, oldest first, with at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(str(path))


def commit_batches(
    stream_df: DataFrame,
    target: Target,
    process_batch: Callable[[DataFrame, Change], None],
    config: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to ``process_batch`` in a ``target`` transaction.

    The batch ID is committed with its rows. If the job stops between that commit and Spark's checkpoint commit,
    the batch replayed after the restart is detected and skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        marker_key = f"stream {batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        with target.begin() as change:
            if batch_id > change.marks.get(marker_key, -1):
                process_batch(batch_df, change)
                change.marks[marker_key] = batch_id
            else:
                # Stateful operators save their state only when their output is consumed.
                batch_df.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    spark = stream_df.sparkSession
    with unless_set(
        spark, {**STATE_SETTINGS, SHUFFLE_PARTITIONS: shuffle_partitions(spark)}
    ):
        return writer.option(
            "checkpointLocation", config.checkpoint or f"{target.path}/_checkpoint"
        ).start()
