"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import byte_pairs, mixing, repeated_lines, simhash, toxicity
from ledgerloom.llm.jobs import compute_default_rates, train_toxicity_model
from ledgerloom.llm.vocabulary import Vocabulary
from ledgerloom.sources.tables import table_path
from ledgerloom.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Keep null or empty texts and duplicates."""
    return toxicity.drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that occur in many documents. All rows are kept, even if the text is null or becomes empty.

    ``n_chars``, if present, is recomputed from the remaining text. It is null for null text.
    """
    cleaned_df = repeated_lines.drop_repeated_lines(docs, with_counts=False)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per SimHash cluster. Exact duplicates share a cluster, as do all texts without words."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, so its share of words matches its weight. Upsampled rows keep their id."""
    return mixing.mix_sources(docs, compute_default_rates(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, ``token_ids`` and ``n_tokens`` for every row, including duplicates.

    ``round_trips`` indicates whether decoding the ids reproduces the text. Null or empty text yields no tokens.
    """
    vocabulary = Vocabulary.load()
    return byte_pairs.decode(
        byte_pairs.encode(docs, vocabulary), vocabulary
    ).selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "CAST(size(token_ids) AS long) AS n_tokens",
        "decoded = CAST(coalesce(text, '') AS binary) AS round_trips",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_pair_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
