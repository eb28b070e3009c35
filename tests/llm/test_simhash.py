"""Test SimHash grouping against an all-pairs fingerprint comparison."""

import random
import re

import pytest
import xxhash

from ledgerloom import workspace
from ledgerloom.llm import components, jobs, simhash
from ledgerloom.llm.components import label_components
from ledgerloom.llm.hamming import split_into_segments
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_kept,
    make_documents,
    lower_ascii,
    make_documents_with_ids,
    generate_text,
    split_words,
    with_extra_columns,
)
from tests.support import make_df, get_executed_plan, settings, values


def plain_fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text or ""))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def all_pairs_groups(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b
        and ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    )
    return reference_components(fingerprints, edges)


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the executed plan of every materialized intermediate result."""
    plans = []
    original_materialize = workspace.materialize

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return original_materialize(df)

    for module in (workspace, components, simhash):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    return plans


def test_sample_corpus_matches_all_pairs_comparison(spark, corpus_dir, corpus):
    fingerprints = {row["doc_id"]: plain_fingerprint(row["text"]) for row in corpus}
    groups = all_pairs_groups(fingerprints)
    assert values(jobs.simhash_groups(spark, corpus_dir)) == sorted(
        (i, f"{fingerprints[i]:016x}", groups[i]) for i in fingerprints
    )


def test_groups_near_duplicates_with_their_original(spark):
    texts = [
        f"{generate_text(seed, 3000)} {generate_text(100 + edit, 5 * edit)}"
        for seed in range(4)
        for edit in range(8)
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    groups = all_pairs_groups(fingerprints)
    assert 4 <= len(set(groups.values())) < len(set(fingerprints.values()))
    assert (
        dict(
            values(
                simhash.near_duplicate_groups(make_documents(spark, *texts)),
                "doc_id",
                "component_id",
            )
        )
        == groups
    )


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS[1:], "a b c d", generate_text(1, 70_000), "same " * 70_000],
    ids=lambda t: ascii(t[:12]),
)
def test_fingerprints_of_edge_case_and_long_texts_match_reference(text):
    assert simhash.fingerprint(text) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize(("distance", "segments"), [(3, 2), (3, 4), (5, 3), (1, 4)])
def test_preserves_connectivity_in_chains_and_skewed_buckets(spark, distance, segments):
    rng, codes = random.Random(3), set()
    for _ in range(40):
        code = rng.getrandbits(64)
        for _ in range(10):
            code ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
            codes.add(code)
    codes |= {rng.getrandbits(20) for _ in range(3 * simhash.BUCKET_ROW_SIZE)}
    signed_codes = [code - (code >> 63 << 64) for code in codes]
    edges = values(
        simhash.link_fingerprints(
            make_df(spark, "fingerprint long", *zip(signed_codes)), distance, segments
        )
    )
    assert reference_components(signed_codes, edges) == all_pairs_groups(
        dict(zip(signed_codes, signed_codes)), distance
    )
    assert len(edges) < 8 * len(codes)


def test_labels_chain_and_star_components_across_batches(spark):
    chain = [(n, n + 1) for n in range(400)]
    star = [(-(2**63), -n) for n in range(1, 400)]
    edges = [*chain, *star, *star[:9], *((n, n + 1) for n in range(1000, 1100, 2))]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}):
        labels = dict(
            values(label_components(make_df(spark, "node long, other long", *edges)))
        )
    assert reference_components(labels, labels.items()) == reference_components(
        {node for edge in edges for node in edge}, edges
    )
    assert len(set(labels.values())) == 52


def test_deduplication_shuffles_text_column_once(spark, corpus_dir, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        simhash.drop_near_duplicates(
            spark.read.parquet(f"{corpus_dir}/documents.parquet")
        ).explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput .*\btext#", capsys.readouterr().out)) == 1
    )


def test_probes_from_small_file_are_not_broadcast(spark, tmp_path):
    spark.range(1000).selectExpr("xxhash64(id) AS fingerprint").write.parquet(
        str(tmp_path / "prints")
    )
    edges = simhash.link_fingerprints(
        spark.read.parquet(str(tmp_path / "prints")), 3, 2
    )
    assert re.findall(r"(\w+Join) .*\bInner\b", get_executed_plan(edges)) == [
        "SortMergeJoin"
    ]


@pytest.mark.parametrize(
    "operator", [simhash.near_duplicate_groups, simhash.drop_near_duplicates]
)
def test_grouping_uses_no_broadcast_joins(spark, stored_plans, operator):
    result = operator(
        make_documents(
            spark,
            *(
                f"{generate_text(0, 3000)} {generate_text(100 + edit, 5 * edit)}"
                for edit in range(8)
            ),
        )
    )
    assert any("min_by" in plan for plan in stored_plans)
    assert set(
        re.findall(r"\w+Join\b", "".join([*stored_plans, get_executed_plan(result)]))
    ) == {"SortMergeJoin"}


def test_edges_in_many_small_files_are_contracted_in_one_pass(spark, stored_plans):
    chain = make_df(spark, "node long, other long", *((n, n + 1) for n in range(40)))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        labels = dict(values(label_components(chain)))
    assert sorted(labels) == list(range(41)) and len(set(labels.values())) == 1
    assert sum("MapInArrow" in plan for plan in stored_plans) == 1


def test_segment_radii_satisfy_pigeonhole_bound():
    for num_segments in (2, 3, 4, 7):
        for distance in range(30):
            segments = split_into_segments(num_segments, distance)
            assert (
                sum(segment.width for segment in segments) == 64
                and sum(segment.radius + 1 for segment in segments) == distance + 1
            )


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    first, second, third = (generate_text(seed, 300) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (2, first.upper()),
        (None, first),
        (None, second),
        (None, second),
        (7, third),
    ]
    rows += [(7, third), (8, None), (9, ""), (10, " \n")]
    docs = with_extra_columns(
        make_documents_with_ids(spark, *rows),
        "fingerprint",
        "document",
        "place",
        "component_id",
    )
    groups = values(simhash.near_duplicate_groups(docs), "doc_id", "component_id")
    assert groups == [(None, None)] * 2 + [
        (None, 2),
        (2, 2),
        (5, 2),
        (5, 2),
        (7, 7),
        (7, 7),
        (8, 8),
        (9, 8),
        (10, 8),
    ]

    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, second),
        (2, first.upper()),
        (7, third),
        (8, None),
    ]
    assert_extra_columns_kept(
        deduplicated_df, "fingerprint", "document", "place", "component_id"
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(make_documents(spark)).collect() == []
    assert simhash.drop_near_duplicates(make_documents(spark)).collect() == []
