"""A sharded Bloom filter over existing keys, stored as a table so that it can scale beyond a single machine.

Each key sets its bits in one 4 KB shard. Probing the filter is a regular join on the shard number.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.keyed import lookup_join
from ledgerloom.sources.target import Target

SHARD_BITS = 32768
# 2.5 bytes per key gives a false positive rate of about 1 in 5,000.
BITS_PER_KEY = 20
NUM_HASHES = 7

_BIT_POSITION_EXPRESSIONS = [
    f"pmod(xxhash64(_hash, {hash_index}), {SHARD_BITS})"
    for hash_index in range(NUM_HASHES)
]


def save_bloom_filter(existing_df: DataFrame, key: str, target: Target) -> None:
    """Build a Bloom filter over the ``key`` column and write it to ``target``, overwriting any previous filter."""
    hashes_df = existing_df.select(F.xxhash64(key).alias("_hash"))
    estimated_keys = hashes_df.agg(F.approx_count_distinct("_hash")).first()[0]
    num_shards = max(1, math.ceil(estimated_keys * BITS_PER_KEY / SHARD_BITS))
    # Distinct hashes are evenly distributed and far cheaper to shuffle than a partial bitmap per task and shard.
    sharded_df = (
        hashes_df.distinct()
        .selectExpr(f"pmod(_hash, {num_shards}) AS shard", "_hash")
        .repartition("shard")
    )
    positions_df = sharded_df.selectExpr(
        "shard", f"explode(array({', '.join(_BIT_POSITION_EXPRESSIONS)})) AS position"
    )
    with target.begin() as txn:
        txn.overwrite(
            positions_df.groupBy("shard").agg(
                F.bitmap_construct_agg("position").alias("bitmap")
            )
        )
        txn.marks["shards"] = num_shards
        txn.report(estimated_keys=estimated_keys, bytes=num_shards * SHARD_BITS // 8)


def _is_bit_set(position: str) -> str:
    byte_expr = f"int(conv(hex(substring(_bitmap, {position} DIV 8 + 1, 1)), 16, 10))"
    return f"getbit({byte_expr}, {position} % 8) = 1"


def probe_bloom_filter(df: DataFrame, key: str, filter_target: Target) -> DataFrame:
    """Add ``maybe_stored`` using only the saved Bloom filter. False means the key is definitely new."""
    txn = filter_target.begin()
    hashed_df = df.withColumn("_hash", F.xxhash64(key)).withColumn(
        "_shard", F.pmod("_hash", txn.marks["shards"])
    )
    joined_df = lookup_join(hashed_df, txn.read().toDF("_shard", "_bitmap"), ["_shard"])
    all_bits_set = " AND ".join(
        _is_bit_set(position) for position in _BIT_POSITION_EXPRESSIONS
    )
    return joined_df.select(
        *df.columns, F.expr(f"coalesce({all_bits_set}, false) AS maybe_stored")
    )
