"""Tests that a merge shuffles only the affected rows rather than the whole table."""

from ledgerloom.operators import merges
from ledgerloom.operators.entities import INVOICES
from ledgerloom.operators.keyed import bloom_anti_join
from tests.support import make_df, records, settings, count_shuffled_rows, table, values

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_with_actions_avoids_shuffling_unaffected_lines(spark, target):
    target.replace(
        table(spark, "stg_invoices", *({"invoice_id": f"i{n}"} for n in range(500)))
    )
    merges.replace_invoices(records(spark, {"id": "i7"}, {"id": "new"}), target)
    with settings(spark, NO_BROADCAST_CONF):
        merged_df = merges.with_actions(target, INVOICES)
        assert 0 < count_shuffled_rows(merged_df, "notes") <= 5
    assert values(merged_df.groupBy("action").count()) == [
        ("inserted", 1),
        ("kept", 499),
        ("replaced", 1),
    ]


def test_bloom_anti_join_handles_null_keys_and_mismatched_key_types(spark):
    df = spark.range(500).selectExpr("int(nullif(id, 0)) AS key", "string(id) AS notes")
    with settings(spark, NO_BROADCAST_CONF):
        unmatched_df = bloom_anti_join(
            df, make_df(spark, "key long", (None,), (1,), (1,), (2**40,)), ["key"]
        )
        assert 0 < count_shuffled_rows(unmatched_df, "notes") <= 5 and values(
            unmatched_df, "key"
        ) == list(range(2, 500))
