"""Composite document keys for corpora with null or duplicate ids.

Operators join their results back to the input on ``DOC_KEY``: the id and a digest of the text.
Different texts therefore never share a result, and a heavily reused id does not become a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, xxhash64

from streamwatch.llm.batches import sanitize_text

DOC_KEY = ["doc_id", "digest"]


def text_digest(text: Column | str = "text") -> Column:
    """Return a non-null 64-bit hash of the text."""
    return xxhash64(text)


def key_columns() -> tuple[Column, Column]:
    """Return the ``DOC_KEY`` columns, derived from ``doc_id`` and ``text``."""
    return col("doc_id").cast("long"), text_digest().alias("digest")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``DOC_KEY`` and ``text``, replacing null text with an empty string."""
    return docs.select(*key_columns(), sanitize_text("text").alias("text"))


def min_key_aggregates() -> tuple[Column, Column]:
    """Return aggregate expressions that select the ``DOC_KEY`` of a row with the smallest id."""
    return F.min("doc_id").alias("doc_id"), min_by("digest", "doc_id").alias("digest")
