"""Deduplicate boilerplate lines shared by many documents, such as licence notices and menus."""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import (
    ASCII_WHITESPACE,
    document_key,
    index_range,
    let,
    unique_column_name,
    text_or_empty,
)
from ledgerloom.operators.keyed import lookup_join
from ledgerloom.workspace import materialize


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = 5,
    min_length: int = 40,
    with_counts: bool = True,
) -> DataFrame:
    """Remove repeated lines from ``text``. ``with_counts`` adds ``n_lines`` (the original count) and ``n_dropped``.

    Lines are split on ``\\n`` and compared after trimming ASCII whitespace and lowercasing A-Z. A line of at least
    ``min_length`` code points that occurs under at least ``min_documents`` distinct ids is kept only for the largest id.

    All rows are returned, with an empty text if every line was removed. A null or empty text counts as one empty line
    and is unchanged. Rows that share an id count once. Rows with a null id do not count towards the threshold and never
    keep a repeated line. Other columns pass through, unless replaced by the two count columns.

    Counting shuffles only 128-bit hashes, with partial aggregation before each shuffle. A single join attaches the
    positions to drop to each document, and the text is rebuilt within its row.
    """
    occurrences = materialize(_hash_lines(docs, min_length))
    line_stats = occurrences.groupBy("line").agg(
        F.count_distinct("document.doc_id").alias("holders"),
        F.max("document.doc_id").alias("keeper"),
    )
    repeated_lines = lookup_join(
        occurrences,
        line_stats.filter(F.col("holders") >= min_documents),
        ["line"],
        "inner",
    )

    join_key = unique_column_name(docs, "document")
    positions_col = unique_column_name(docs, "positions")
    removals_by_doc = repeated_lines.filter("NOT document.doc_id <=> keeper").groupBy(
        F.col("document").alias(join_key)
    )
    joined_df = lookup_join(
        docs.withColumn(join_key, document_key()),
        removals_by_doc.agg(F.collect_set("position").alias(positions_col)),
        [join_key],
    )

    lines = F.split(text_or_empty(), "\n")
    remaining_lines = let(
        lines,
        lambda all_lines: F.transform(
            F.array_except(index_range(F.size(all_lines)), positions_col),
            lambda i: all_lines[i],
        ),
    )
    output_columns = {
        "text": F.when(F.isnull(positions_col), F.col("text")).otherwise(
            F.array_join(remaining_lines, "\n")
        )
    }
    if with_counts:
        output_columns["n_lines"] = F.size(lines).cast("long")
        output_columns["n_dropped"] = F.coalesce(
            F.array_size(positions_col), F.lit(0)
        ).cast("long")
    return joined_df.withColumns(output_columns).drop(join_key, positions_col)


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return ``document``, ``position`` and the ``line`` hash for normalised lines that meet ``min_length``."""
    keyed_df = docs.select(document_key().alias("document"), "text")
    lines = keyed_df.select(
        "document", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    trimmed_df = lines.withColumn(
        "line", F.btrim("line", F.lit(ASCII_WHITESPACE))
    ).filter(F.length("line") >= min_length)
    lowercased_df = trimmed_df.withColumn(
        "line", F.translate("line", string.ascii_uppercase, string.ascii_lowercase)
    )
    return lowercased_df.withColumn(
        "line", F.expr("struct(xxhash64(line) AS high, xxhash64(1, line) AS low)")
    )
