"""Test that every per-document operator handles nulls, duplicate rows and empty input."""

import pytest
from pyspark.sql.functions import col, lit

from streamwatch.llm.decontamination import flag_contaminated
from streamwatch.llm.language_id import identify_languages, train_language_model
from streamwatch.llm.near_duplicates import group_near_duplicates
from streamwatch.llm.quality_classifier import grade_documents, train_quality_classifier
from streamwatch.llm.quality_rules import apply_rules
from streamwatch.llm.repeated_spans import remove_repeats
from streamwatch.llm.secret_scan import find_secrets
from streamwatch.llm.token_counts import UnigramVocabulary, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_random_text


def languages(docs):
    return identify_languages(
        docs, train_language_model(docs.withColumn("lang", lit("en")))
    )


def grades(docs):
    ratings = docs.select("doc_id", (col("doc_id") % 2).alias("grade"))
    return grade_documents(docs, train_quality_classifier(docs, ratings), min_grade=1)


def contamination(docs):
    return flag_contaminated(docs, docs.select(col("doc_id").alias("item_id"), "text"))


def tokens(docs):
    return count_tokens(docs, UnigramVocabulary({"▁": -1.0, "w": -2.0}))


OPERATORS = [
    apply_rules,
    contamination,
    find_secrets,
    grades,
    group_near_duplicates,
    languages,
    remove_repeats,
    tokens,
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_returns_one_result_per_row_and_identical_results_for_duplicates(
    spark, operator
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, make_random_text(1, 60)), (None, None)]
    rows += [(50, make_random_text(3, 80))] * 2 + [
        (-(2**63), make_random_text(2, 120_000))
    ]
    invalid_utf8_df = make_documents_df(spark, [(60, "")]).withColumn(
        "text", lit(b"a\xff b").cast("string")
    )
    results = operator(make_documents_df(spark, rows).union(invalid_utf8_df)).collect()
    assert sorted(str(row.doc_id) for row in results) == sorted(
        ["60", *(str(n) for n, _ in rows)]
    )
    first, second = (row for row in results if row.doc_id == 50)
    assert first == second


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_and_null_inputs_preserve_row_count_and_share_output_schema(
    spark, operator
):
    empty_result = operator(make_documents_df(spark, []))
    null_result = operator(make_documents_df(spark, [None, None]))
    assert empty_result.collect() == []
    assert len(null_result.collect()) == 2
    assert empty_result.dtypes == null_result.dtypes
