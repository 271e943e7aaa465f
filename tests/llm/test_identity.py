"""Test that rows with null or duplicate IDs are processed based on their own text."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from streamwatch.llm import near_duplicates
from streamwatch.llm.decontamination import drop_contaminated, flag_contaminated
from streamwatch.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from streamwatch.llm.packing import pack_pieces
from streamwatch.llm.repeated_spans import find_repeats, remove_repeats
from tests.llm.corpus import make_documents_df, make_random_text, replace_words


def test_clean_text_sharing_id_with_contaminated_text_is_not_flagged(spark):
    leaked = make_random_text("item", 30)
    clean = make_random_text("clean", 30)
    docs = make_documents_df(
        spark, [(1, leaked), (1, clean), (None, leaked), (None, clean), (None, None)]
    )
    benchmark = make_documents_df(spark, [leaked], "item_id long, text string")
    flags = (
        flag_contaminated(docs, benchmark).orderBy("doc_id", "contaminated").collect()
    )
    assert [row.contaminated for row in flags] == [False, False, True, False, True]
    clean_rows = drop_contaminated(docs, benchmark).orderBy("doc_id", "text").collect()
    assert [row[:2] for row in clean_rows] == [(None, None), (None, clean), (1, clean)]


def test_span_removal_does_not_affect_other_text_with_same_id(spark):
    duplicated = make_random_text("copied", 60)
    unique = make_random_text("unique", 90)
    docs = make_documents_df(spark, [(1, duplicated), (2, duplicated), (2, unique)])
    assert sorted(row.kept for row in remove_repeats(docs).collect()) == [
        b"",
        b"",
        unique.encode(),
    ]


def test_heavily_duplicated_text_is_fully_removed_without_sorting_every_copy(spark):
    docs = make_documents_df(spark, [(1, make_random_text(0, 60))] * 3000)
    assert find_repeats(docs).count() < 1000
    assert remove_repeats(docs).filter("length(kept) = 0").count() == 3000


def test_texts_with_same_id_are_grouped_and_deduplicated_independently(spark):
    first, second, unique = (make_random_text(seed, 200) for seed in range(3))
    rows = [(1, first), (2, replace_words(first, [9])), (2, unique), (3, first)]
    rows += [(3, second), (3, second.upper()), (3, replace_words(second, [9]))]
    docs = make_documents_df(spark, rows)
    groups = sorted(
        (row.doc_id, row.component_id) for row in group_near_duplicates(docs).collect()
    )
    assert groups == [(1, 1), (2, 1), (2, 2), (3, 1), (3, 3), (3, 3), (3, 3)]
    deduplicated = sorted(row[:2] for row in drop_near_duplicates(docs).collect())
    assert deduplicated[:-1] == [(1, first), (2, unique)]
    assert deduplicated[-1] in rows[-3:]


def test_heavily_duplicated_row_is_compared_once(spark, monkeypatch):
    member_counts = []
    original_link = near_duplicates.link_around_hubs

    def spy_link(members, *args):
        member_counts.append(members.count())
        return original_link(members, *args)

    monkeypatch.setattr(near_duplicates, "link_around_hubs", spy_link)
    text = make_random_text(0, 200)
    docs = make_documents_df(spark, [(1, text), (2, replace_words(text, [9]))] * 1000)
    assert group_near_duplicates(docs).filter("component_id = 1").count() == 2000
    assert member_counts == [2]


def test_null_ids_do_not_reduce_packing_efficiency(spark):
    lengths = np.random.default_rng(0).integers(1, 65, 20_000)
    table = pa.table({"digest": np.arange(len(lengths)), "length": lengths})
    pieces = spark.createDataFrame(table).withColumns(
        {"doc_id": lit(None).cast("long"), "piece": lit(0)}
    )
    packed = pack_pieces(pieces, shards=8, sequence_length=64)
    assert packed.select("sequence_id").distinct().count() < 1.02 * lengths.sum() / 64
