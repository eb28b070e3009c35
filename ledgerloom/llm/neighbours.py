"""Approximate maximum inner product search (MIPS) using multi-index hashing over learned binary codes.

Each vector is indexed in four hash tables, one per substring of its code. The tables are partitioned into cells by the
substring's leading bits, and a query is routed only to the cells it probes. Each cell retrieves all candidates within
the Hamming radius and reranks them using the original vectors.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.llm.binary_codes import Coder, to_padded_matrix
from ledgerloom.llm.columns import index_range, large_literal, total, uniform
from ledgerloom.llm.hamming import (
    CODE_BITS,
    Segment,
    hamming_ball_masks,
    split_into_segments,
)
from ledgerloom.sources.frames import create_empty_df
from ledgerloom.workspace import materialize, materialize_with_metric

SUBSTRINGS = 4
SUBSTRING_BITS = CODE_BITS // SUBSTRINGS
# Initial radius increment for retrying queries with too few neighbours. It doubles after each retry.
FIRST_WIDENING = 4

_RESULT_DDL = "query_id long, rank int, vec_id long, score double"
_MATCHES_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "distance": pa.int64(),
    }
)
_MATCHES_DDL = "query_id long, vec_id long, score double, distance long"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    max_sample: int = 10_000,
    trial_queries: int = 256,
    cell_rows: int = 1 << 15,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the double-precision inner
    product, ties go to the smaller id, and a query never matches its own id. Each query gets ``k`` rows, or all
    candidates if there are fewer. Rows with a null id are excluded, as are vectors that are null, zero or contain a
    null or non-finite component. Duplicate ids are deduplicated by keeping the lexicographically greatest vector.
    Short vectors are zero-padded. If either input is empty, the result is empty.

    All vectors are indexed, using codes trained on at most ``max_sample`` of them. The search radius is the smallest
    that achieves ``recall`` against brute-force results for at most ``trial_queries`` queries. Each task holds up to
    roughly ``cell_rows`` vectors and as many queries, regardless of how many share a code.
    """
    index_df = _filter_valid_vectors(vectors)
    query_df = _filter_valid_vectors(queries)
    norm = F.sqrt(
        total(F.transform("embedding", lambda component: F.pow(component, 2)))
    )
    vector_count, width, max_norm = index_df.agg(
        F.count("*"), F.max(F.size("embedding")), F.max(norm)
    ).first()
    query_count, query_width = query_df.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    if not vector_count or not query_count:
        return create_empty_df(vectors.sparkSession, StructType.fromDDL(_RESULT_DDL))

    coder = Coder.fit(
        to_padded_matrix(
            _sample(index_df, vector_count, max_sample)["embedding"],
            max(width, query_width),
        ),
        max_norm,
    )
    index_df = _encode_vectors(index_df, coder, as_query=False)
    query_df = _encode_vectors(query_df, coder, as_query=True)
    distances = _compute_ground_truth_distances(
        index_df, _sample(query_df, query_count, trial_queries), coder.width, k
    )
    radius = (
        int(np.quantile(distances, recall, method="higher"))
        if vector_count > k and len(distances)
        else CODE_BITS
    )

    cell_bits = min(
        max(math.ceil(math.log2(vector_count / cell_rows)), 0), SUBSTRING_BITS
    )
    results, radius_step = [], FIRST_WIDENING
    while query_count:
        matches = materialize(
            _rank_top_k(
                search_within_radius(
                    index_df, query_df, radius, coder.width, k, cell_bits, cell_rows
                ),
                k,
            )
        )
        if radius == CODE_BITS:
            results.append(matches)
            break
        completed_ids = matches.filter(F.col("rank") == k).select(
            F.col("query_id").alias("vec_id")
        )
        query_df, query_count = materialize_with_metric(
            query_df.join(completed_ids, "vec_id", "left_anti"), "count(1)"
        )
        retry_ids = query_df.select(F.col("vec_id").alias("query_id"))
        results.append(
            matches.join(retry_ids, "query_id", "left_anti") if query_count else matches
        )
        radius = min(radius + radius_step, CODE_BITS)
        radius_step = 2 * radius_step
    return reduce(DataFrame.unionByName, results).select(
        "query_id", "rank", "vec_id", "score"
    )


def search_within_radius(
    index_df: DataFrame,
    query_df: DataFrame,
    radius: int,
    width: int,
    k: int,
    cell_bits: int,
    cell_rows: int,
) -> DataFrame:
    """Return the top ``k`` matches per query and cell within Hamming distance ``radius``, without duplicate pairs.

    Cells with more than ``cell_rows`` vectors or queries are salted: vectors by ``part`` and queries by ``lane``.
    """
    segments = split_into_segments(SUBSTRINGS, radius)
    cell_ids = F.array(
        *(
            F.shiftright(segment.of(F.col("code")), SUBSTRING_BITS - cell_bits)
            for segment in segments
        )
    )
    index_entries, query_entries = (
        df.select("*", F.posexplode(cell_ids).alias("table", "cell"))
        for df in (index_df, query_df)
    )
    masks = large_literal(
        [hamming_ball_masks(cell_bits, segment.radius) for segment in segments],
        "array<array<long>>",
    )
    probes = query_entries.withColumn(
        "mask", F.explode(masks[F.col("table")])
    ).withColumn("cell", F.expr("cell ^ mask"))

    def count_salts(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("table", "cell").agg(
            F.ceil(F.count("*") / cell_rows).cast("int").alias(output_col)
        )

    # Small enough to broadcast: at most 4 tables of 65,536 cells.
    salt_counts = F.broadcast(
        materialize(
            count_salts(index_entries, "parts").join(
                count_salts(probes, "lanes"), ["table", "cell"]
            )
        )
    )

    def salt_and_group(df: DataFrame, salt_col: str, other_salt_col: str):
        salted_df = df.join(salt_counts, ["table", "cell"]).withColumn(
            salt_col, F.pmod(F.hash("vec_id"), f"{salt_col}s")
        )
        replicated_df = salted_df.withColumn(
            other_salt_col, F.explode(index_range(F.col(f"{other_salt_col}s")))
        )
        group_cols = ("table", "cell", "part", "lane")
        # Re-alias the columns to avoid ambiguous references when both sides come from the same DataFrame.
        return replicated_df.select(
            *(
                F.col(name).alias(name)
                for name in (*group_cols, "vec_id", "embedding", "code")
            )
        ).groupBy(*group_cols)

    def search_group(
        group_key: tuple, vectors: pa.Table, queries: pa.Table
    ) -> pa.Table:
        match_batches = _probe_cell(
            vectors,
            queries,
            segments[: group_key[0].as_py() + 1],
            cell_bits,
            radius,
            width,
            k,
        )
        return pa.Table.from_batches(match_batches, _MATCHES_SCHEMA).combine_chunks()

    return (
        salt_and_group(index_entries, "part", "lane")
        .cogroup(salt_and_group(probes, "lane", "part"))
        .applyInArrow(search_group, _MATCHES_DDL)
    )


def _probe_cell(
    vectors: pa.Table,
    queries: pa.Table,
    segments: Sequence[Segment],
    cell_bits: int,
    radius: int,
    width: int,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Probe one cell of the last segment's hash table, skipping candidates covered by earlier ``segments``."""
    if not len(vectors) or not len(queries):
        return
    *earlier_segments, current_segment = segments
    key_bits = SUBSTRING_BITS - cell_bits

    def extract_substring(code: np.ndarray, segment: Segment) -> np.ndarray:
        return (code >> segment.shift) & ((1 << segment.width) - 1)

    bucket_keys = extract_substring(vectors["code"].to_numpy(), current_segment) % (
        1 << key_bits
    )
    vectors = vectors.take(np.argsort(bucket_keys))
    bucket_sizes = np.bincount(bucket_keys, minlength=1 << key_bits)
    bucket_ends = bucket_sizes.cumsum()
    ids = vectors["vec_id"].to_numpy()
    codes = vectors["code"].to_numpy()
    matrix = to_padded_matrix(vectors["embedding"], width)
    popcounts = np.bitwise_count(np.arange(1 << key_bits))
    masks_by_radius = [
        np.flatnonzero(popcounts <= max_flips)
        for max_flips in range(current_segment.radius + 1)
    ]

    query_rows = zip(
        queries["vec_id"].to_numpy(),
        queries["code"].to_numpy(),
        to_padded_matrix(queries["embedding"], width),
    )
    for query_id, code, query in query_rows:
        prefix_distance = int(
            extract_substring(code ^ codes[0], current_segment) >> key_bits
        ).bit_count()
        probes = (
            extract_substring(code, current_segment) % (1 << key_bits)
        ) ^ masks_by_radius[current_segment.radius - prefix_distance]
        counts = bucket_sizes[probes]
        indices = np.repeat(bucket_ends[probes] - counts.cumsum(), counts) + np.arange(
            counts.sum()
        )
        indices = indices[_hamming_distances(codes[indices], code) <= radius]
        for segment in earlier_segments:
            indices = indices[
                np.bitwise_count(extract_substring(codes[indices] ^ code, segment))
                > segment.radius
            ]
        # Unlike a matrix product, a row-wise sum gives identical vectors identical scores regardless of position.
        yield _build_top_k_batch(
            query_id,
            code,
            ids[indices],
            codes[indices],
            (matrix[indices] * query).sum(axis=1),
            k,
        )


def _compute_ground_truth_distances(
    index_df: DataFrame, queries: pa.Table, width: int, k: int
) -> np.ndarray:
    """Return the Hamming distances from ``queries`` to their exact ``k`` nearest neighbours in ``index_df``."""
    query_rows = list(
        zip(
            queries["vec_id"].to_numpy(),
            queries["code"].to_numpy(),
            to_padded_matrix(queries["embedding"], width),
        )
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, codes, matrix = (
                batch["vec_id"].to_numpy(),
                batch["code"].to_numpy(),
                to_padded_matrix(batch["embedding"], width),
            )
            yield pa.concat_batches(
                [
                    _build_top_k_batch(query_id, code, ids, codes, matrix @ query, k)
                    for query_id, code, query in query_rows
                ]
            )

    return (
        _rank_top_k(index_df.mapInArrow(scan_partition, _MATCHES_DDL), k)
        .select("distance")
        .toArrow()["distance"]
        .to_numpy()
    )


def _build_top_k_batch(
    query_id: int,
    code: int,
    ids: np.ndarray,
    codes: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    indices = np.flatnonzero(ids != query_id)
    if len(indices) > k:
        indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
    indices = indices[np.lexsort((ids[indices], -scores[indices]))[:k]]
    columns = [
        np.full(len(indices), query_id),
        ids[indices],
        scores[indices],
        _hamming_distances(codes[indices], code).astype(np.int64),
    ]
    return pa.record_batch(columns, schema=_MATCHES_SCHEMA)


def _hamming_distances(codes: np.ndarray, code: int) -> np.ndarray:
    return np.bitwise_count((codes ^ code).view(np.uint64))


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(F.col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    is_valid = (
        is_finite
        & F.exists("embedding", lambda component: component != 0)
        & F.col("vec_id").isNotNull()
    )
    return df.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _encode_vectors(df: DataFrame, coder: Coder, as_query: bool) -> DataFrame:
    deduplicated_df = df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    return materialize(
        deduplicated_df.withColumn("code", coder.code("embedding", as_query))
    )


def _sample(df: DataFrame, row_count: int, sample_size: int) -> pa.Table:
    """Sample up to ``sample_size`` rows by id hash. Prefiltering avoids collecting that many rows from every task."""
    sample_key = uniform("vec_id")
    sample = (
        df.filter(sample_key * row_count < 2 * sample_size)
        .orderBy(sample_key, "embedding")
        .limit(sample_size)
        .toArrow()
    )
    return (
        sample
        if len(sample)
        else df.orderBy(sample_key, "embedding").limit(sample_size).toArrow()
    )
