"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "\n\n",
    "ÉCOLE école İstanbul straße ΟΔΟΣ",
    "no\xa0break em\x85next\x1cfile line",
    "😀 👩‍👩‍👧 \x00 日本語のテキスト",
    "it's we'll they'RE  'd ''s 1,234.5 ½",
    "12345 67890 !!!",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo zu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a multi-partition DataFrame of ``texts`` with sequential ids starting at 0."""
    return make_documents_with_ids(spark, *enumerate(texts))


def make_documents_with_ids(
    spark: SparkSession, *rows: tuple[int | None, str | None]
) -> DataFrame:
    return make_df(spark, "doc_id long, text string", *rows).repartition(3)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns whose values equal their names, including one whose name needs quoting."""
    return df.withColumns({name: F.lit(name) for name in (*names, "odd.name")})


def assert_extra_columns_kept(df: DataFrame, *names: str) -> None:
    rows = [row.asDict() for row in df.collect()]
    assert rows and len(set(df.columns)) == len(df.columns)
    assert all(row[name] == name for row in rows for name in (*names, "odd.name"))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()
