"""Near-duplicate detection using SimHash fingerprints (Charikar 2002) and multi-index hashing."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import apply_text_udf
from ledgerloom.llm.columns import document_key, large_literal, unique_column_name
from ledgerloom.llm.components import label_components, find_local_components
from ledgerloom.llm.hamming import CODE_BITS, hamming_ball_masks, split_into_segments
from ledgerloom.operators.keyed import shuffle_lookup_join
from ledgerloom.workspace import materialize

HASH_SEED = 42
# Number of shingle hashes unpacked into bits at a time, to bound memory use on long texts.
SHINGLE_BATCH_SIZE = 1 << 15
# Skewed buckets are split into rows of roughly this many fingerprints. All rows are still searched.
BUCKET_ROW_SIZE = 256


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash: the bits set in more than half of the XXH64 hashes of the text's shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words has fingerprint 0.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(CODE_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, CODE_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, segments: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``; other columns are ignored.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest id in the
    connected component. Null and empty texts have fingerprint 0 and are matched normally. Duplicate rows are preserved.
    Rows with a null id are also matched normally, and a component with only null ids gets a null ``component_id``.
    ``segments`` affects only performance: more segments mean fewer probes but larger buckets.
    """
    fingerprints, groups = _group_near_duplicates(
        docs, shingle_words, max_distance, segments
    )
    # Materializing the groups discards their partitioning, so Spark can split skewed fingerprints in the join.
    return shuffle_lookup_join(
        fingerprints, materialize(groups.drop("first")), ["fingerprint"]
    ).selectExpr(
        "document.doc_id", "fingerprint", "leader.document.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, segments: int = 2
) -> DataFrame:
    """Keep the full row with the smallest id (nulls last) from each group of :func:`near_duplicate_groups`.

    Ties between rows with the same id, including exact duplicates, are broken by a hash of their values.
    """
    _, groups = _group_near_duplicates(docs, shingle_words, max_distance, segments)
    join_key = unique_column_name(docs, "document")
    rank_col = unique_column_name(docs, "place")
    representatives = groups.filter("leader = first").select(
        F.col("leader.document").alias(join_key)
    )
    row_hash = F.xxhash64(F.struct("*").dropFields("text").cast("string"))
    # Spark also applies the one-row-per-key limit before the shuffle. The join reuses that shuffle only if both
    # join keys have exactly the same type, including field nullability.
    keyed_df = docs.withColumns(
        {
            join_key: document_key().cast(representatives.schema[join_key].dataType),
            rank_col: row_hash,
        }
    )
    ranked_df = keyed_df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(join_key).orderBy(rank_col))
    )
    return (
        ranked_df.filter(F.col(rank_col) == 1)
        .join(representatives.hint("merge"), join_key, "left_semi")
        .drop(join_key, rank_col)
    )


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int, segments: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row fingerprints, and each fingerprint's ``first`` document and group representative (``leader``)."""
    fingerprint_expr = apply_text_udf(
        lambda text: fingerprint(text, shingle_words), "long"
    )
    fingerprints = materialize(
        docs.select(
            document_key().alias("document"), fingerprint_expr.alias("fingerprint")
        )
    )
    first_doc = F.expr(
        "min(struct(document.doc_id IS NULL AS unnamed, document)) AS first"
    )
    distinct_df = materialize(fingerprints.groupBy("fingerprint").agg(first_doc))

    components = label_components(
        link_fingerprints(distinct_df, max_distance, segments)
    )
    component_labels = components.withColumnRenamed("node", "fingerprint")
    members = component_labels.join(distinct_df.hint("merge"), "fingerprint")
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    groups = shuffle_lookup_join(
        distinct_df,
        shuffle_lookup_join(component_labels, representatives, ["component"]),
        ["fingerprint"],
    )
    return fingerprints, groups.selectExpr(
        "fingerprint", "first", "coalesce(leader, first) AS leader"
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, segments: int
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be unique on ``fingerprint``. Each fingerprint is indexed by every segment value and probes
    the Hamming ball around it, then candidates are verified against the full distance. A pair only needs to be found
    once, so probes skip values greater than their own. Each task reduces its matches to a spanning forest before
    emitting them.
    """
    segment_specs = split_into_segments(segments, max_distance)
    segment_values = F.array(
        *(segment.of(F.col("fingerprint")) for segment in segment_specs)
    )
    index_df = fingerprints.select(
        "fingerprint", F.posexplode(segment_values).alias("segment", "value")
    )

    masks = large_literal(
        [
            hamming_ball_masks(segment.width, segment.radius)
            for segment in segment_specs
        ],
        "array<array<long>>",
    )
    exploded_df = index_df.withColumn(
        "mask", F.explode(masks[F.col("segment")])
    ).filter("value ^ mask <= value")
    probes = exploded_df.selectExpr("fingerprint", "segment", "value ^ mask AS value")

    def is_near_duplicate(candidate: Column) -> Column:
        return F.bit_count(candidate.bitwiseXOR(F.col("fingerprint"))).between(
            1, max_distance
        )

    # Force a shuffle join: the planner sizes the probes from the file before the explode and would broadcast them.
    candidates = shuffle_lookup_join(
        probes, _build_buckets(index_df), ["segment", "value"], "inner"
    )
    verified_df = candidates.select(
        "fingerprint", F.filter("members", is_near_duplicate).alias("matches")
    )
    return verified_df.mapInArrow(_reduce_to_spanning_edges, "node long, other long")


def _build_buckets(index_df: DataFrame) -> DataFrame:
    """Collect fingerprints into ``members`` by ``segment`` and ``value``, salting large buckets to bound row size."""
    salt_counts = index_df.groupBy("segment", "value").agg(
        F.ceil(F.count("*") / BUCKET_ROW_SIZE).alias("rows")
    )
    joined_df = shuffle_lookup_join(
        index_df, salt_counts.filter("rows > 1"), ["segment", "value"]
    )
    salt = F.expr("pmod(xxhash64(fingerprint), coalesce(rows, 1)) AS row")
    return (
        joined_df.groupBy("segment", "value", salt)
        .agg(F.collect_list("fingerprint").alias("members"))
        .drop("row")
    )


def _reduce_to_spanning_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch's matches to one edge from each fingerprint to the smallest in its connected component."""
    for batch in batches:
        source_nodes = np.repeat(
            batch["fingerprint"].to_numpy(), batch["matches"].value_lengths().to_numpy()
        )
        nodes, roots = find_local_components(
            source_nodes, batch["matches"].flatten().to_numpy()
        )
        is_non_root = nodes != roots
        yield pa.record_batch({"node": nodes[is_non_root], "other": roots[is_non_root]})
