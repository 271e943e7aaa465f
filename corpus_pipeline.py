"""Preprocess raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the ``documents`` schema,
and each result is materialized before it is read, so executor loss never recomputes a stage.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from streamwatch.llm.decontamination import drop_contaminated
from streamwatch.llm.language_id import filter_by_language_score, train_language_model
from streamwatch.llm.near_duplicates import drop_near_duplicates
from streamwatch.llm.packing import assemble_sequences
from streamwatch.llm.queries import pack_documents, read_corpus
from streamwatch.llm.secret_scan import redact_secrets
from streamwatch.session import build_session
from streamwatch.workspace import scratch


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on labelled documents and drop documents in no known language.

    Null, empty and letterless texts are dropped. A null ``lang`` only excludes a row from training.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles are at least 80 percent similar.

    The document with the smallest id is kept. Duplicate rows collapse to one; rows with no id or
    no words never match another row.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. Null texts stay null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 2,048 tokens.

    Each chunk keeps its token ``ids``. Every row is packed; a null text yields only the end token.
    """
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, retaining only the final table.

    The first stage drops null and empty texts, and the second drops duplicate rows. Texts are never
    truncated, extra columns are passed through, and an empty table produces no sequences.
    """
    docs = read_corpus(spark, sf_dir)
    *filters, (_, last_stage) = STAGES
    with scratch(spark) as materialize:
        for name, stage in filters:
            docs = materialize(stage(spark, docs, sf_dir), name)
        # Packing materializes its own output, so the result survives scratch table cleanup.
        return last_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents and benchmark")
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    chunks_df = run(build_session("corpus pipeline"), arguments.tables)
    assemble_sequences(chunks_df).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
