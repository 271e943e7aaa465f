"""Skew-aware join of corpus seeds to the seeds of benchmark items that share phrases.

Thousands of items may start with the same question stem, which may also appear in a third of the
corpus. Joining on such a *hot* seed would produce their cross product, although few pairs really
overlap. Hot seeds are therefore joined on a *context key* (the ``clue`` column): a hash of the
seed, one nearby word and that word's offset from the seed.

A true overlap matches either one rare context key or enough frequent ones. Each rare key forms its
own *pattern*, and a seed's frequent keys form one more, shared by all items with that phrase. The
join uses prefix filtering: if ``k`` of a pattern's ``n`` keys must match, at least one of its
``n - k + 1`` rarest keys does (Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity
Joins in Data Cleaning", 2006). Only those are used as join keys, and a pattern is expanded to its
items only after it matches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from streamwatch.workspace import Store

HOT_SEED_THRESHOLD = 16


@dataclass(frozen=True)
class SeedJoin:
    """Finds every alignment where a window containing a shared seed matches within tolerance.

    A window has ``window`` words, of which up to ``substitutions`` may differ and at most ``lead``
    precede the seed. Seeds and context keys that occur more than ``crowd`` times in the benchmark
    are treated as hot keys. This threshold affects performance, not which overlaps are found.
    """

    window: int
    substitutions: int
    lead: int
    store: Store
    crowd: int = HOT_SEED_THRESHOLD

    def alignments(self, excerpts: DataFrame, items: DataFrame) -> DataFrame:
        """Return distinct candidate alignments as ``excerpt``, ``item`` and ``shift``.

        ``shift`` is the position in the excerpt that aligns with word 0 of the item. Both inputs
        need a ``seeds`` column; ``excerpts`` also needs ``words`` and ``items`` needs ``item_words``.
        """
        item_seeds = items.select("item", inline("seeds")).withColumnRenamed(
            "place", "item_place"
        )
        hot_seed_counts = (
            item_seeds.groupBy("seed").count().filter(col("count") > self.crowd)
        )
        hot_seeds = self.store(hot_seed_counts.select("seed"), "crowded-seeds")
        hits = excerpts.select("excerpt", inline("seeds"))
        hits = hits.join(item_seeds.join(hot_seeds, "seed", "left_anti"), "seed").drop(
            "seed"
        )
        if not hot_seeds.isEmpty():
            hits = hits.unionByName(self._crowded_hits(excerpts, items, hot_seeds))
        shift = col("place") - col("item_place")
        return hits.select("excerpt", "item", shift.alias("shift")).distinct()

    def _crowded_hits(
        self, excerpts: DataFrame, items: DataFrame, hot_seeds: DataFrame
    ) -> DataFrame:
        item_patterns = self.store(self._patterns(items, hot_seeds), "seed-patterns")
        prefix_keys = F.slice("wanted", 1, size("wanted") - col("needed") + 1)
        patterns = item_patterns.select("pattern", "wanted", "needed").distinct()
        prefix_index = self.store(
            patterns.withColumn("clue", explode(prefix_keys)), "pattern-index"
        )
        seeded_excerpts = excerpts.select(
            "excerpt", col("words.hash").alias("words"), "seeds"
        )
        matched = (
            self._with_clues(seeded_excerpts, hot_seeds, "excerpt")
            .withColumn("clue", explode("clues"))
            .join(prefix_index, "clue")
            .filter(size(array_intersect("clues", "wanted")) >= col("needed"))
            .select("excerpt", "place", "pattern")
            .distinct()
        )
        return matched.join(item_patterns, "pattern").select(
            "excerpt", "place", "item", "item_place"
        )

    def _patterns(self, items: DataFrame, hot_seeds: DataFrame) -> DataFrame:
        """Build the patterns for each ``item_place``.

        ``wanted`` lists the context keys, rarest first, and ``needed`` is how many must match.
        """
        length = size("item_words")
        min_matches = when(length < self.window, length).otherwise(
            self.window - self.substitutions
        )
        seeded_items = items.withColumns(
            {"words": col("item_words"), "needed": min_matches}
        )
        context_keys = self._with_clues(seeded_items, hot_seeds, "item", "needed")
        context_keys = self.store(
            context_keys.withColumn("clue", explode("clues")).drop("clues"), "clues"
        )
        key_counts = self.store(context_keys.groupBy("clue").count(), "clue-counts")
        context_keys = context_keys.join(key_counts, "clue")
        is_frequent = col("count") > self.crowd
        frequent_patterns = (
            context_keys.filter(is_frequent)
            .groupBy("item", "place", "needed")
            .agg(
                sort_array(collect_list(struct("count", "clue")))["clue"].alias(
                    "wanted"
                )
            )
            .filter(size("wanted") >= col("needed"))
        )
        rare_patterns = context_keys.filter(~is_frequent).select(
            "item", "place", lit(1), array("clue")
        )
        patterns = frequent_patterns.union(rare_patterns).withColumnRenamed(
            "place", "item_place"
        )
        return patterns.withColumn("pattern", xxhash64("wanted", "needed"))

    def _with_clues(
        self, df: DataFrame, hot_seeds: DataFrame, *passthrough_cols: str
    ) -> DataFrame:
        """Return the position (``place``) and context keys (``clues``) of each hot seed in ``df``.

        ``df`` must have ``words`` and ``seeds`` columns.
        """
        seed_pos = col("place")
        start = greatest(seed_pos - self.lead, lit(0))
        context_words = F.slice(
            "words", start + 1, seed_pos + self.window - start
        ).alias("around")

        def build_context_key(word: Column, idx: Column) -> Column:
            return xxhash64("seed", start + idx - seed_pos, word)

        return (
            df.select(*passthrough_cols, "words", inline("seeds"))
            .select(*passthrough_cols, "seed", "place", context_words)
            .join(hot_seeds, "seed")
            .select(
                *passthrough_cols,
                "place",
                transform("around", build_context_key).alias("clues"),
            )
        )
