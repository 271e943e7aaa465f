"""Test the threshold-based quality rules against reference SQL and on boundary values."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from streamwatch.llm.quality_rules import Rule, apply_rules
from streamwatch.llm.queries import RULE_VERDICTS_SQL, rule_verdicts
from tests.comparison import assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
    read_records,
)


def assert_matches_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(RULE_VERDICTS_SQL).to_arrow_table()
    assert_same_table(rule_verdicts(spark, str(data_dir)).toArrow(), expected)


def test_matches_reference_sql_on_stored_documents(spark, stored_dir):
    assert_matches_sql(spark, stored_dir)


def test_matches_reference_sql_on_edge_case_and_repetitive_texts(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "The\n", "É\t", "#", "- x...\n", "\n", "😀 "]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments[: 2 + n % 8], k=n)) for n in range(150)
    ]
    texts += ["\n".join(f"- the item{n}..." for n in range(30))]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    assert_matches_sql(spark, tmp_path)


def test_counts_million_word_document_without_truncation(spark):
    result_df = apply_rules(
        make_documents_df(
            spark, [make_random_text(0, 1_000_000) + " the same five words again" * 2]
        )
    )
    assert tuple(result_df.select("n_words", "n_repeat_words").first()) == (
        1_000_010,
        10,
    )


def test_thresholds_are_inclusive_and_short_texts_can_be_exempt(spark):
    prefix = "one two three four five six seven eight nine "
    rules = [
        Rule("symbols", "symbols_per_word", at_most=0.1),
        Rule("plain", "n_capitals", at_least=1, from_words=11),
    ]
    texts = [prefix + "#", prefix + "##", prefix + "ten more", None]
    rows = collect_by_id(apply_rules(make_documents_df(spark, texts), rules))
    assert [(rows[n].failed_rules, rows[n].kept) for n in range(4)] == [
        ([], True),
        (["symbols"], False),
        (["plain"], False),
        ([], False),
    ]
    assert apply_rules(make_documents_df(spark, texts[1:2]), rules=[]).first().kept


def test_rules_have_low_false_positive_and_false_negative_rates(spark, stored_dir):
    results = collect_by_id(rule_verdicts(spark, stored_dir))
    labelled = [
        (results[row["doc_id"]], row["quality"])
        for row in read_records(stored_dir, "labels")
    ]
    good_passed = [
        row.kept for row, quality in labelled if quality and not row.base_failed
    ]
    junk_passed = [row.kept for row, quality in labelled if not quality]
    assert sum(good_passed) >= 0.99 * len(good_passed)
    assert sum(junk_passed) <= 0.05 * len(junk_passed)


def test_physical_plan_only_scans_and_projects(spark, stored_dir, capsys):
    apply_rules(spark.read.parquet(f"{stored_dir}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert not [
        node for node in ("Python", "Exchange", "Generate", "Aggregate") if node in plan
    ]
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
