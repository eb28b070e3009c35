"""Size-limited sampling of labelled documents for classifier training."""

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import apply_text_udf
from ledgerloom.llm.columns import document_key, uniform
from ledgerloom.operators.keyed import lookup_join
from ledgerloom.workspace import materialize

NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether the document is in the 20% held out for evaluation; false if its id is null."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def fit_on_sample(
    examples_df: DataFrame, fit: Callable[[list[tuple[np.ndarray, ...]], list], dict]
) -> dict:
    """Call ``fit(features, labels)`` on :func:`sample_training_examples` output. Features must be structs of arrays.

    Training runs in a single task, with examples in a pseudorandom order that is independent of input
    partitioning. Only the fitted model, a dictionary of plain values and arrays, is collected to the driver.
    """

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, labels = [], []
        for batch in batches:
            features += [
                tuple(field.values.to_numpy() for field in row.values())
                for row in batch["features"]
            ]
            labels += batch["label"].to_pylist()
        yield pa.record_batch({"model": [pickle.dumps(fit(features, labels))]})

    model_rows = (
        examples_df.repartition(1)
        .sortWithinPartitions("order")
        .mapInArrow(fit_batches, "model binary")
        .collect()
    )
    return pickle.loads(model_rows[0]["model"]) if model_rows else fit([], [])


def sample_training_examples(
    docs: DataFrame,
    labels_df: DataFrame,
    extract_features: Callable[[str], Any],
    feature_type: str,
    max_examples: int,
    max_bytes: int,
) -> DataFrame:
    """Return ``order``, ``label`` and ``features`` for up to ``max_examples`` documents and ``max_bytes`` of total text.

    ``labels_df`` has ``doc_id`` and ``label``; features come from ``extract_features(text)``. Sampling is hash-based
    and class-balanced as far as the data allows. Documents without an id, label or text are excluded. Rows are
    deduplicated, and an id with multiple labels gets the maximum. Selecting the sample shuffles only ids and sizes.
    """
    doc_labels_df = (
        labels_df.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    sizes_df = docs.select(
        "doc_id",
        document_key().alias("document"),
        F.octet_length("text").alias("bytes"),
    ).distinct()
    candidates_df = materialize(
        lookup_join(sizes_df, doc_labels_df, ["doc_id"], "inner").filter(
            F.col("bytes").between(1, max_bytes)
        )
    )
    with_counts_df = lookup_join(
        candidates_df, candidates_df.groupBy("label").count(), ["label"]
    )
    # Estimate each document's rank within its label, so those far beyond the limit can be dropped before sorting.
    ranked_df = with_counts_df.withColumn(
        "place", uniform("document") * F.col("count")
    ).filter(F.col("place") < 2 * max_examples)
    top_df = ranked_df.orderBy("place", "document").limit(max_examples)
    flagged_df = top_df.withColumn(
        "fits", F.sum("bytes").over(Window.orderBy("place", "document")) <= max_bytes
    )

    sample_df = F.broadcast(flagged_df.filter("fits").select("document", "label"))
    features_df = (
        docs.select(document_key().alias("document"), "text")
        .join(sample_df, "document")
        .select(
            F.xxhash64(F.lit("order"), "document").alias("order"),
            "label",
            apply_text_udf(extract_features, feature_type).alias("features"),
        )
    )
    return features_df.dropDuplicates(["order"])
