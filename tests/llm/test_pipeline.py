"""Test the corpus pipeline on synthetic cases, stage by stage and end to end."""

import re
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from streamwatch.folders import CreatedFolderTracker
from streamwatch.workspace import materialize
from tests.llm.corpus import make_random_text, replace_words
from tests.support import get_physical_plan

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
        "kept": pa.string(),
    }
)


def write_corpus(data_dir, rows, items):
    records = [
        {"doc_id": doc_id, "text": text, "lang": lang} for doc_id, text, lang in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    benchmark = pa.table({"item_id": range(len(items)), "text": items})
    pq.write_table(benchmark, data_dir / "benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    item = make_random_text("item", 30)
    original = make_random_text(0, 300)
    rows = [
        (0, original, "en"),
        (0, original, "en"),
        (1, None, "en"),
        (2, "12345 !!!", None),
        (3, "сегодня хорошая погода", None),
        (4, replace_words(original, [100, 200]), "en"),
        (5, f"{make_random_text(5, 50)} {replace_words(item, [7, 14, 21])}", "en"),
        # A fake credential for testing.
        (6, f"{make_random_text(6, 50)} password=Xk29fjq7Lp", None),
        (7, make_random_text(7, 20_000), "en"),
    ]
    data_dir = write_corpus(tmp_path, rows, [item, None])
    docs, ids_per_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.columns == DOCUMENTS_SCHEMA.names
        ids_per_stage.append(
            sorted(row.doc_id for row in docs.select("doc_id").collect())
        )
    assert ids_per_stage == [[0, 0, 4, 5, 6, 7], [0, 5, 6, 7], [0, 6, 7], [0, 6, 7]]
    redacted = docs.filter("doc_id = 6").first()
    assert redacted.text == f"{make_random_text(6, 50)} password=[REDACTED]"
    assert redacted.n_chars == len(redacted.text)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).collect()
    assert {row.doc_id for row in packed} == {0, 6, 7}
    assert all(len(row.ids) == 4 * row.length for row in packed)
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == sorted(packed)


def test_no_task_needs_two_python_workers(spark, tmp_path, monkeypatch):
    original = make_random_text(0, 300)
    rows = [(0, original, "en"), (1, replace_words(original, [100]), "en")]
    plans = []
    original_write = CreatedFolderTracker.write

    def spy_write(tracker, df, *args):
        plans.append(get_physical_plan(df))
        original_write(tracker, df, *args)

    monkeypatch.setattr(CreatedFolderTracker, "write", spy_write)
    plans.append(
        get_physical_plan(
            corpus_pipeline.run(spark, write_corpus(tmp_path, rows, ["one item"]))
        )
    )
    plan_trees = [plan.partition("\n\n")[0] for plan in plans]
    assert any("Arrow" in tree for tree in plan_trees)
    for tree in plan_trees:
        assert ("Arrow", "Arrow") not in pairwise(
            re.findall("Arrow|Exchange|Scan", tree)
        ), tree


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], ["one item"])).collect()
        == []
    )
