"""Queries that run the corpus operators on a directory of tables with production settings.

When an operator returns large data, such as token ids or retained bytes, its query reports a
checksum instead. Tokenizer files are read from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``).
"""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from streamwatch.llm.decontamination import flag_contaminated
from streamwatch.llm.html_text import extract_main_text
from streamwatch.llm.language_id import identify_languages, train_language_model
from streamwatch.llm.near_duplicates import group_near_duplicates
from streamwatch.llm.packing import tokenize_and_split, pack_pieces, compute_num_shards
from streamwatch.llm.quality_classifier import grade_documents, train_quality_classifier
from streamwatch.llm.quality_rules import apply_rules
from streamwatch.llm.repeated_spans import remove_repeats
from streamwatch.llm.secret_scan import FIXED_KINDS, find_secrets
from streamwatch.llm.similarity import JaccardSimilarity
from streamwatch.llm.token_counts import UnigramVocabulary, count_tokens
from streamwatch.sources.tables import repartition_across_cores, get_table_path

JUNK, TOXIC, CLEAN = range(3)

# DuckDB SQL reference implementations of two queries, used as an independent check.
_SQL_DIR = files(__package__) / "sql"
RULE_VERDICTS_SQL = (_SQL_DIR / "rule_verdicts.sql").read_text("utf-8")
NEAR_DUPLICATE_GROUPS_SQL = (_SQL_DIR / "near_duplicate_groups.sql").read_text("utf-8")


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` table."""
    path = get_table_path(data_dir, name)
    return repartition_across_cores(spark.read.parquet(path), path)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's credentials by kind, and report their spans and maximum strength."""

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return array_join(spans, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    return find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in FIXED_KINDS
        ),
        sha2(format_spans(filter_by_kind(*FIXED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        array_max("secrets.guess_bits").alias("max_guess_bits"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece to a 2,048-token training sequence."""
    return pack_documents(read_corpus(spark, data_dir), tokenizer_dir, with_ids=False)


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = True
) -> DataFrame:
    """Tokenize and pack ``docs`` as in ``packed_sequences``, including token ``ids`` by default."""
    pieces = tokenize_and_split(
        docs, _get_tokenizer_path("word_bpe_49k.json", tokenizer_dir), by_word=True
    )
    pieces = pieces.withColumn("ids_crc32", crc32("ids"))
    return pack_pieces(
        pieces if with_ids else pieces.drop("ids"), compute_num_shards(docs)
    ).drop("digest")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using unigram segmentation with a 32,000-piece vocabulary."""
    model_path = _get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    vocabulary = UnigramVocabulary.from_sentencepiece(model_path)
    return count_tokens(read_corpus(spark, data_dir), vocabulary)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality rules."""
    return apply_rules(read_corpus(spark, data_dir)).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out a third of the documents from training."""
    docs = read_corpus(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the match locations."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return flag_contaminated(read_corpus(spark, data_dir), benchmark)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every passage of at least 200 bytes that occurs more than once in the corpus."""
    return remove_repeats(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade documents on the junk/toxic/clean scale and mark those likely to be clean as kept."""
    docs = read_corpus(spark, data_dir)
    model = train_quality_classifier(
        docs, labels_to_grades(read_corpus(spark, data_dir, "labels"))
    )
    return grade_documents(docs, model, min_grade=CLEAN)


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map the binary ``quality`` and ``toxic`` labels to a ``grade``, or null if undetermined."""
    toxicity_grade = when(col("toxic") == 1, TOXIC).when(col("toxic") == 0, CLEAN)
    grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, toxicity_grade)
    return labels.select("doc_id", grade.alias("grade"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.8."""
    return group_near_duplicates(
        read_corpus(spark, data_dir), JaccardSimilarity(shingle_words=4)
    )


def _get_tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
