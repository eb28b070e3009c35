"""Helpers for applying a Python function to document text in Arrow batches."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ledgerloom.llm.columns import text_or_empty

# Approximate number of characters per chunk for vectorized operations, regardless of batch size.
CHUNK_CHARACTERS = 3 << 20


def text_bytes() -> Column:
    """Return the text as binary UDF input, so that invalid UTF-8 cannot fail an entire batch."""
    return text_or_empty().cast("binary")


def read_text(value: pa.Scalar) -> str:
    """Decode a :func:`text_bytes` value, replacing invalid UTF-8 with U+FFFD."""
    return value.as_py().decode(errors="replace")


def iter_text_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Decode a :func:`text_bytes` batch and yield it in order, in chunks of a few megabytes. Texts are never split."""
    chunk, chunk_size = [], 0
    for value in texts:
        if chunk_size >= CHUNK_CHARACTERS:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append(read_text(value))
        chunk_size += len(chunk[-1])
    yield chunk


def apply_text_udf(func: Callable[[str], Any], data_type: str) -> Column:
    """Apply ``func`` to each document's full text. Only one text per batch is held as a Python object at a time."""
    result_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(result_type)

    def compute_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(read_text(text)) for text in texts], arrow_type)

    return F.arrow_udf(compute_batch, result_type)(text_bytes())
