"""Test near-duplicate grouping against brute force, and HyperMinHash's statistical properties."""

import random
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from streamwatch.llm import hyperminhash
from streamwatch.llm.components import merge_components
from streamwatch.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from streamwatch.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from streamwatch.llm.similarity import JaccardSimilarity
from streamwatch.workspace import scratch
from tests.comparison import assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_random_text,
    replace_words,
)


def group_by_brute_force(texts, size):
    """Return each text's shingle count and component ID (the lowest index in its component)."""
    shingles = []
    for words in ((text or "").encode().lower().split() for text in texts):
        starts = range(max(len(words) - size + 1, bool(words)))
        shingles.append({tuple(words[i : i + size]) for i in starts})
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return list(zip(map(len, shingles), labels))


def make_random_sketches(rng, common, own, count):
    shared_hashes = rng.integers(2**64, size=(count, common), dtype=np.uint64)
    for _ in range(2):
        hashes = np.hstack(
            [shared_hashes, rng.integers(2**64, size=(count, own), dtype=np.uint64)]
        )
        yield hyperminhash.sketch(
            np.sort(hashes).ravel(), np.arange(count + 1) * (common + own)
        )


@pytest.mark.parametrize(("size", "block_bytes"), [(4, 2_000_000), (5, 20_000)])
def test_grouping_matches_brute_force_on_variants_chains_and_shared_passages(
    spark, size, block_bytes
):
    rng = random.Random(size)
    base = make_random_text("base", 150)
    chain = make_random_text("chain", 900)
    texts = [
        replace_words(base, rng.sample(range(150), rng.randint(1, 5)), f"v{n % 9}")
        for n in range(200)
    ]
    texts += [" ".join(chain.split()[i : i + 100]) for i in range(0, 800, 9)]
    texts += [
        f"{make_random_text('passage', 60)} {make_random_text(n, 5 + n % 30)}"
        for n in range(150)
    ]
    for n in range(40):
        n_shared_shingles = 4 * (n + 1)
        words = make_random_text(
            f"limit{n}", n_shared_shingles * 5 // 4 + size - 1 + n % 2
        ).split()
        texts += [" ".join(words), " ".join(words[: n_shared_shingles + size - 1])]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\n\tB ",
        "É b",
        "é b",
        *[make_random_text("copy", 30)] * 20,
    ]
    rng.shuffle(texts)
    rows = collect_by_id(
        group_near_duplicates(
            make_documents_df(spark, texts), JaccardSimilarity(size), block_bytes
        )
    )
    for doc_id, (n_shingles, component_id) in enumerate(
        group_by_brute_force(texts, size)
    ):
        assert rows[doc_id][1:] == (n_shingles, component_id, component_id == doc_id)


@pytest.mark.parametrize("own_words", [16, 70])
def test_documents_sharing_only_boilerplate_skip_tiled_comparison(
    spark, monkeypatch, own_words
):
    monkeypatch.delattr("streamwatch.llm.near_duplicates.link_remainder")
    texts = [
        f"{make_random_text('template', 100)} {make_random_text(n, own_words)}"
        for n in range(1500)
    ]
    assert group_near_duplicates(make_documents_df(spark, texts)).filter(
        "kept"
    ).count() == len(texts)


def test_matches_reference_sql_on_stored_documents(spark, stored_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{stored_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(NEAR_DUPLICATE_GROUPS_SQL).to_arrow_table()
    assert_same_table(near_duplicate_groups(spark, stored_dir).toArrow(), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = make_random_text(0, 200)
    rows = [
        (3, text),
        (3, text),
        (4, replace_words(text, [9])),
        (5, None),
        (None, text),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "3",
        "5",
        "None",
    ]


def test_chain_and_star_graphs_each_form_one_component_across_partitions(spark):
    chain_edges = spark.range(3000).select(
        col("id").alias("a"), (col("id") + 1).alias("b")
    )
    star_edges = spark.range(5001, 8000).select(
        lit(5000).cast("long").alias("a"), col("id")
    )
    nodes = spark.range(8000).withColumn("component", col("id"))
    with scratch(spark) as store:
        merged = merge_components(
            nodes, chain_edges.union(star_edges).repartition(8), store
        )
        sizes = merged.groupBy("component").count().filter("count > 1").collect()
    assert sorted(row["count"] for row in sizes) == [3000, 3001]


def test_disjoint_sets_match_expected_collision_rate():
    left, right = make_random_sketches(
        np.random.default_rng(0), common=0, own=1500, count=6000
    )
    observed = ((left == right) & (left != 0)).sum(axis=1).mean()
    assert observed == pytest.approx(
        hyperminhash.expected_collisions(1500, 1500), rel=0.2
    )


@pytest.mark.parametrize("own", [1, 2, 12, 50, 500])
def test_pairs_at_threshold_have_accurate_estimates_and_no_false_negatives(own):
    left, right = make_random_sketches(
        np.random.default_rng(own), 8 * own, own, count=2000
    )
    sizes = np.full(2000, 9 * own)
    assert hyperminhash.estimate_jaccard(
        left, right, sizes, sizes
    ).mean() == pytest.approx(0.8, abs=0.005)
    assert hyperminhash.may_reach_similarity(0.8, left, right, sizes, sizes).all()
    rows_per_band = hyperminhash.rows_per_band(0.8, 1e-5)
    keys = [
        hyperminhash.band_keys(sketches, rows_per_band) for sketches in (left, right)
    ]
    assert (keys[0] == keys[1]).any(axis=1).all()
