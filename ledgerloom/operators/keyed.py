"""Joins and per-key aggregations that stay parallel under heavy key skew."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ordering columns that determine the latest version of a record.
RECENCY_ORDER = ("fetched_at", "record_id")

# Number of 64-bit slots in the Bloom filter. This bounds the broadcast size regardless of the number of keys.
BLOOM_FILTER_SLOTS = 1 << 20


def lookup_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``left_df``, which may be skewed, to ``right_df``, which has few rows per key, using null-safe equality.

    Adaptive query execution splits a skewed partition across tasks only if both sides come directly from a shuffle
    and no later step relies on the join's partitioning. A plain equi-join adjacent to an aggregation on the same
    key meets neither condition. Null-safe equality partitions by derived expressions, so it meets both.
    No broadcast is forced: Spark uses one only when ``right_df`` is below the broadcast threshold.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    joined_df = left_df.join(
        right_df.withColumnsRenamed(aliases), F.expr(condition), how
    )
    return (
        joined_df
        if how in ("left_semi", "left_anti")
        else joined_df.drop(*aliases.values())
    )


def shuffle_lookup_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run :func:`lookup_join` as a sort-merge join, for narrow DataFrames that both grow with the input.

    Spark decides whether to broadcast based on compressed size, but the data can be many times larger once exploded
    or loaded into an in-memory hash table.
    """
    return lookup_join(left_df, right_df.hint("merge"), keys, how)


def semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` whose key appears at least once in ``right_df``."""
    return lookup_join(left_df, right_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` whose key does not appear in ``right_df``."""
    return lookup_join(left_df, right_df.select(*keys).distinct(), keys, "left_anti")


def split_by_bloom_filter(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a wide ``left_df`` into possible matches and definite non-matches in ``right_df``, without shuffling it.

    Each key in ``right_df`` sets three bits in one slot. The false positive rate is only a few percent even with
    ten million keys.
    """
    key_hash = F.xxhash64(*keys)
    slot = F.pmod(key_hash, F.lit(BLOOM_FILTER_SLOTS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    bitmask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", F.expr("1L"), pos) for pos in bit_positions),
    )
    # Align the key types, because equal numbers of different types hash differently.
    right_keys_df = right_df.select(
        *(F.col(key).try_cast(left_df.schema[key].dataType).alias(key) for key in keys)
    )
    bloom_df = F.broadcast(
        right_keys_df.groupBy(slot.alias("_slot")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    might_match = (slot == F.col("_slot")) & (
        bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return left_df.join(bloom_df, might_match, "left_semi"), left_df.join(
        bloom_df, might_match, "left_anti"
    )


def bloom_anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run :func:`anti_join` with a Bloom pre-filter, for a wide ``left_df`` in which most rows have no match.

    ``left_df`` is scanned twice, but only the possible matches are shuffled.
    """
    candidates_df, unmatched_df = split_by_bloom_filter(left_df, right_df, keys)
    return unmatched_df.unionByName(anti_join(candidates_df, right_df, keys))


def find_existing_keys(
    batch_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct non-null keys of ``batch_df`` that appear in ``existing_df``, which is usually far larger.

    If the batch is small enough to broadcast, the optimizer pushes the join below the aggregation, so the existing keys
    are scanned but not shuffled. Otherwise both sides are partially deduplicated before a single shuffle.
    """
    return (
        existing_df.select(*keys)
        .distinct()
        .join(batch_df.select(*keys).distinct(), list(keys), "left_semi")
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = RECENCY_ORDER
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key.

    Unlike a window function, this partially aggregates hot keys before the shuffle.
    """
    return _select_row_per_key(df, keys, order_by, F.max_by)


def get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key."""
    return _select_row_per_key(df, keys, order_by, F.min_by)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    columns = df.columns
    value_struct = F.expr(
        "struct(" + ", ".join(f"`{name}`" for name in columns if name not in keys) + ")"
    )
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(value_struct, F.struct(*order_by)).alias("_row")
    )
    return deduplicated_df.selectExpr(
        *[f"`{name}`" if name in keys else f"_row.`{name}`" for name in columns]
    )
