"""Test that the index returns exactly the codes within its Hamming radius and has high recall against brute force."""

import math
from collections import defaultdict

import numpy as np
import pytest

from ledgerloom.llm import jobs
from ledgerloom.llm.neighbours import find_nearest_neighbours, search_within_radius
from tests.llm.corpus import with_extra_columns
from tests.support import make_df, read_rows, values

SCHEMA = "vec_id long, embedding array<double>"


def check_and_compute_recall(
    result, vectors: dict[int, list[float]], step: int, k: int
) -> float:
    """Validate the ranking and scores of ``result`` and return its recall@k against brute-force search."""
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in values(result):
        assert rank == len(neighbours_by_query[query_id]) + 1 and vec_id != query_id
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), rel=1e-12, abs=1e-12
        )
        neighbours_by_query[query_id].append((-score, vec_id))
    assert sorted(neighbours_by_query) == sorted(
        vec_id for vec_id in vectors if vec_id % step == 0
    )
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    hits = 0
    for query_id, top_k in neighbours_by_query.items():
        assert top_k == sorted(set(top_k)) and len(top_k) == k
        ranked_ids = ids[np.lexsort((ids, -(matrix * vectors[query_id]).sum(axis=1)))]
        hits += len(
            set(ranked_ids[ranked_ids != query_id][:k])
            & {vec_id for _, vec_id in top_k}
        )
    return hits / (k * len(neighbours_by_query))


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(data_dir, "embeddings")
    }
    assert (
        check_and_compute_recall(
            jobs.nearest_embeddings(spark, data_dir), vectors, step=20, k=20
        )
        >= 0.9
    )


def test_recall_with_varying_norms_skew_and_split_cells(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 96))[rng.integers(30, size=3000)] + 0.5 * rng.normal(
        size=(3000, 96)
    )
    points *= rng.uniform(0.5, 2, size=(3000, 1))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = make_df(spark, SCHEMA, *vectors.items())
    result = find_nearest_neighbours(
        df,
        df.filter("vec_id % 5 = 0"),
        k=10,
        max_sample=500,
        trial_queries=100,
        cell_rows=200,
    )
    assert check_and_compute_recall(result, vectors, step=5, k=10) >= 0.9


@pytest.mark.parametrize(("radius", "cell_bits"), [(1, 16), (9, 5), (27, 0)])
def test_probing_returns_each_code_within_radius_once(spark, radius, cell_bits):
    rng = np.random.default_rng(2)
    bit_flips = rng.random((300, 64)) < rng.choice([0.01, 0.07, 0.3], size=(300, 1))
    codes = (
        np.packbits(bit_flips ^ (rng.random(64) < 0.5), axis=1)
        .view(np.int64)
        .ravel()
        .tolist()
    )
    df = make_df(
        spark,
        f"{SCHEMA}, code long",
        *((i, [1.0], code) for i, code in enumerate(codes)),
    )
    result = search_within_radius(
        df,
        df.filter("vec_id < 40"),
        radius,
        width=1,
        k=300,
        cell_bits=cell_bits,
        cell_rows=25,
    )
    expected = [
        (q, i)
        for q in range(40)
        for i in range(300)
        if q != i and ((codes[q] ^ codes[i]) % 2**64).bit_count() <= radius
    ]
    assert expected and values(result, "query_id", "vec_id") == expected


def test_radius_expands_until_every_query_has_k_neighbours(spark):
    vectors = dict(enumerate(np.random.default_rng(3).normal(size=(200, 8)).tolist()))
    df = make_df(spark, SCHEMA, *vectors.items())
    assert (
        check_and_compute_recall(
            find_nearest_neighbours(df, df.filter("vec_id % 10 = 0"), k=5, recall=0.0),
            vectors,
            10,
            5,
        )
        > 0.5
    )


def test_handles_invalid_vectors_ties_duplicate_rows_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (0, [1.0, 1.0]),
        (0, [1.0, 1.0]),
        (3, [2.0]),
        (2, [0.0, 2.0]),
        (2, [0.0, 1.0]),
        (1, [-1.0, 0.0]),
    ]
    df = make_df(
        spark, SCHEMA, *valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)
    )
    df = with_extra_columns(df, "code", "score", "rank", "query_id", "cell")
    result = find_nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id >= 10"))
    assert values(result) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]


def test_returns_no_rows_without_candidates_or_queries(spark):
    single_row_df = make_df(spark, SCHEMA, (0, [1.0]))
    empty_df = make_df(spark, SCHEMA)
    for vectors, queries in (
        (empty_df, empty_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        result = find_nearest_neighbours(vectors, queries)
        assert result.collect() == [] and result.columns == [
            "query_id",
            "rank",
            "vec_id",
            "score",
        ]
