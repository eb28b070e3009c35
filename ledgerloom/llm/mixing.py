"""Upsample and downsample documents so that each source contributes its target share of words.

Compute the source sizes, assign each source a ``weight``, convert the weights to sampling rates, and sample::

    sources = compute_source_sizes(docs).join(weights, "source")
    mixed = mix_sources(docs, compute_sampling_rates(sources))

Only one row per source is shuffled, unless the rates table exceeds Spark's broadcast threshold.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import (
    index_range,
    uniform,
    unique_column_name,
    text_or_empty,
    split_words,
)
from ledgerloom.operators.keyed import lookup_join
from ledgerloom.operators.ordered import (
    assign_range_blocks,
    add_window_measures,
    sum_before,
)
from ledgerloom.workspace import materialize


def _word_count() -> Column:
    return F.size(split_words(text_or_empty())).cast("long")


def compute_source_sizes(docs: DataFrame) -> DataFrame:
    """Count words per ``source`` as ``source_size``. Null sources form their own group, and null texts count as 0."""
    return materialize(
        docs.groupBy("source").agg(F.sum(_word_count()).alias("source_size"))
    )


def assign_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add ``weight`` by cycling through ``weights``, with sources sorted in code point order, nulls last."""
    order = F.col("source").asc_nulls_last()
    indexed_df = add_window_measures(
        assign_range_blocks(sources, order), [], [order], place=sum_before(F.lit(1))
    )
    weight = F.lit([float(value) for value in weights])[
        (F.col("place") % len(weights)).cast("int")
    ]
    return indexed_df.select("source", "source_size", weight.alias("weight"))


def compute_sampling_rates(
    sources: DataFrame, budget: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Return ``source``, ``source_size``, ``target`` (in words) and ``rate``, given each source's size and ``weight``.

    ``budget`` times the total word count is allocated in proportion to weight. Each target is capped at ``max_rate``
    times its source's size, and the excess is redistributed until no source exceeds its cap. Sources with no words or
    without a positive weight get a target and rate of 0.
    """
    sources_with_caps = sources.select(
        "source",
        "source_size",
        F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"),
        (F.col("source_size") * float(max_rate)).alias("ceiling"),
    )
    # Water-filling: sources reach their caps in this order. Treating any prefix but the correct one as capped
    # underestimates the remaining words per unit of weight, so the maximum over all prefixes is the exact value.
    order = [F.try_divide("ceiling", "weight"), F.col("source")]
    blocks = assign_range_blocks(sources_with_caps, *order)
    total_words, total_weight = blocks.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    prefix_sums = add_window_measures(
        blocks.filter("weight > 0"),
        [],
        order,
        full_words=sum_before("ceiling"),
        full_weight=sum_before("weight"),
    )
    estimate = F.try_divide(
        budget * (total_words or 0) - F.col("full_words"),
        (total_weight or 0) - F.col("full_weight"),
    )
    words_per_weight = prefix_sums.agg(F.max(estimate)).first()[0] or 0.0

    target = F.least("ceiling", F.col("weight") * words_per_weight)
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return materialize(
        blocks.select(
            "source", "source_size", target.alias("target"), rate.alias("rate")
        )
    )


def count_copies(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``size`` in words, the source's ``source_size`` and ``target``, and the sampled number of ``copies``.

    All rows are kept, and existing columns with these names are replaced. See :func:`mix_sources` for the sampling rule.
    """
    rates_col = unique_column_name(docs, "rates")
    rate_struct = F.col(rates_col)
    output_columns = {
        "size": _word_count(),
        "source_size": rate_struct["source_size"],
        "target": rate_struct["target"],
        "copies": _sample_copy_count(rate_struct["rate"], seed),
    }
    return (
        _with_rates(docs, rates, rates_col).withColumns(output_columns).drop(rates_col)
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row ``floor(rate)`` times, plus once more with probability equal to the rate's fractional part.

    Sampling hashes ``seed``, id and text, so it is deterministic across reruns and task retries, supports null ids,
    and gives duplicate rows the same copy count. Empty and null texts use their source's rate. Sources missing from
    ``rates`` are dropped. Copies are identical, including the id, and no column is added or changed.
    """
    rates_col = unique_column_name(docs, "rates")
    copy_col = unique_column_name(docs, "copy")
    copy_index = F.explode(
        index_range(_sample_copy_count(F.col(rates_col)["rate"], seed))
    )
    return (
        _with_rates(docs, rates, rates_col)
        .withColumn(copy_col, copy_index)
        .drop(rates_col, copy_col)
    )


def _with_rates(docs: DataFrame, rates: DataFrame, rates_col: str) -> DataFrame:
    join_key = unique_column_name(docs, "origin")
    lookup_df = rates.select(
        F.col("source").alias(join_key),
        F.struct("source_size", "target", "rate").alias(rates_col),
    )
    return lookup_join(
        docs.withColumn(join_key, F.col("source")), lookup_df, [join_key]
    ).drop(join_key)


def _sample_copy_count(rate: Column, seed: int) -> Column:
    has_extra_copy = uniform(F.lit(seed), "doc_id", "text") < rate - F.floor(rate)
    return F.coalesce(F.floor(rate).cast("int") + has_extra_copy.cast("int"), F.lit(0))
