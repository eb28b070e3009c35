"""Runnable corpus jobs. Each applies one operator to a full table in a data directory and returns a report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (
    byte_pairs,
    language,
    mixing,
    neighbours,
    repeated_lines,
    secret_scan,
    simhash,
    text_quality,
    token_counts,
    toxicity,
)
from ledgerloom.llm.columns import text_or_empty
from ledgerloom.llm.examples import is_held_out
from ledgerloom.llm.vocabulary import Vocabulary
from ledgerloom.sources.tables import table_path

# Default mixing weights, assigned to sources round-robin.
SOURCE_WEIGHTS = (1, 2, 3)


def _read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the ``labels`` table, excluding the held-out 20% of documents."""
    return toxicity.fit_toxicity_model(
        _read_table(spark, data_dir),
        _read_table(spark, data_dir, "labels").filter(~is_held_out()),
    )


def compute_default_rates(docs: DataFrame) -> DataFrame:
    """Compute per-source sampling rates that follow :data:`SOURCE_WEIGHTS` and preserve the total word count."""
    return mixing.compute_sampling_rates(
        mixing.assign_round_robin_weights(
            mixing.compute_source_sizes(docs), SOURCE_WEIGHTS
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier using an 80/20 train/holdout split and score every document."""
    scored_df = toxicity.score_toxicity(
        _read_table(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Build a histogram of document token counts, with coverage and retention at each context length."""
    counts_df = token_counts.count_tokens(
        _read_table(spark, data_dir), Vocabulary.load(ranks_path)
    )
    return token_counts.build_length_histogram(counts_df)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(_read_table(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode every document; report the token count and SHA-256 hashes of the ids and decoded bytes.

    The ids are hashed in the format a trainer would read: little-endian unsigned 32-bit integers.
    """
    vocabulary = Vocabulary.load(ranks_path)
    decoded_df = byte_pairs.decode(
        byte_pairs.encode(_read_table(spark, data_dir), vocabulary), vocabulary
    )
    packed_ids = [
        token.to_bytes(4, "little") for token in range(len(vocabulary.pieces()))
    ]
    return byte_pairs.concat_token_pieces(decoded_df, "packed", packed_ids).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256("packed").alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_step: int = 20, k: int = 20
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of each one whose id is divisible by ``query_step``."""
    embeddings_df = _read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings_df, embeddings_df.filter(F.col("vec_id") % query_step == 0), k
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a hash of those matching known patterns."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return secret_scan.find_secrets(_read_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ),
        _sha256(format_spans(filter_by_kind(*secret_scan.SECRET_PATTERNS))).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier using an 80/20 train/holdout split and predict every document's language."""
    docs = _read_table(spark, data_dir)
    predictions_df = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the corpus's language profiles and flag whether it passes the quality filter."""
    docs = _read_table(spark, data_dir)
    quality_df = text_quality.evaluate_quality(
        docs, text_quality.fit_language_profiles(docs)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "class_distance", "word_distance"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with round-robin weights 1, 2, 3 and report the number of words sampled from each document."""
    docs = _read_table(spark, data_dir)
    copies_df = mixing.count_copies(docs, compute_default_rates(docs))
    return copies_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines repeated across many documents; report per-document drop counts and a hash of the remaining text."""
    cleaned_df = repeated_lines.drop_repeated_lines(_read_table(spark, data_dir))
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", _sha256(text_or_empty()).alias("kept_sha256")
    )


JOBS = (
    toxicity_scores,
    token_length_histogram,
    simhash_groups,
    byte_pair_round_trip,
    nearest_embeddings,
    secret_findings,
    predicted_languages,
    quality_verdicts,
    source_mix,
    deduplicated_lines,
)
