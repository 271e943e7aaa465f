"""Near-duplicate detection based on the Jaccard similarity of word shingles.

1. Each document gets a HyperMinHash sketch. Identical shingle sets are deduplicated to one *node*.
2. Sketches that match on a band of registers share an LSH bucket.
3. Within buckets, sketches whose corrected estimate may reach the threshold form *clusters*.
4. Within clusters, matches are verified against the full shingle sets.

Steps 3 and 4 both start by comparing each member with one likely match, which connects a group of
near-duplicates in linear time. For documents that remain unconnected, shingle counts prune those
with too little overlap with all others combined, such as documents that share a single passage.
Only the remaining candidates are compared (see ``group_links``). Bucket and cluster sizes are not
capped.

Per-bucket and per-cluster aggregates are materialized before being joined back to the members.
Otherwise Spark's adaptive skew join cannot split a hot group's members across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from streamwatch.llm.batches import map_text_chunks
from streamwatch.llm.components import merge_components
from streamwatch.llm.group_links import (
    Matcher,
    find_group_hubs,
    link_around_hubs,
    link_remainder,
    find_unmerged_groups,
)
from streamwatch.llm.identity import (
    DOC_KEY,
    min_key_aggregates,
    key_columns,
    select_keyed_texts,
)
from streamwatch.llm.similarity import JaccardSimilarity
from streamwatch.workspace import Store, materialize, scratch

BLOCK_BYTES = 2_000_000

# Per-member overhead on top of the payload. This also bounds the number of members in a block.
_MEMBER_BYTES = 512
# Sketches are small, but the work per tile is quadratic in its member count.
_SKETCH_WEIGHT = 16 * _MEMBER_BYTES


def group_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component; only that document is ``kept``.
    ``block_bytes`` limits how much data a task compares at once and does not affect the result.

    Produces one output row per input row, and duplicate rows get identical results. A text that is
    null or has no words is never linked. Neither is a row with a null id, which gets a null
    component and is kept. Different texts that share an id are grouped independently.
    Texts are never truncated, other columns are ignored, and empty input yields empty output.
    """
    grouped = _with_representatives(docs, similarity, block_bytes)
    is_kept = col("component_id").eqNullSafe(col("doc_id"))
    return grouped.select("doc_id", "n_shingles", "component_id", is_kept.alias("kept"))


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep one row per near-duplicate group and all rows with a null id, preserving all columns."""
    representative_keys = (
        _with_representatives(docs, similarity, BLOCK_BYTES)
        .filter("is_leader")
        .select(DOC_KEY)
    )
    keyed_rows = docs.select(*key_columns(), struct("*").alias("row")).dropDuplicates(
        DOC_KEY
    )
    deduplicated = keyed_rows.join(
        representative_keys.hint("merge"), DOC_KEY, "left_semi"
    ).select("row.*")
    return docs.filter(col("doc_id").isNull()).union(deduplicated)


def _with_representatives(
    docs: DataFrame, similarity: JaccardSimilarity, block_bytes: int
) -> DataFrame:
    texts = select_keyed_texts(docs)
    with scratch(docs.sparkSession) as store:
        search = _NearDuplicateSearch(similarity, block_bytes, store)
        sketches = search.sketch(texts)
        distinct_sketches = search.fold_copies(sketches)
        clustered, shingle_sets = search.cluster(
            search.share_buckets(distinct_sketches), distinct_sketches, texts
        )
        components = search.confirm(clustered, shingle_sets)
        return materialize(
            search.label(sketches, distinct_sketches, components), "near-duplicates"
        )


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """Steps of a near-duplicate search, with intermediate results materialized between them."""

    similarity: JaccardSimilarity
    block_bytes: int
    store: Store

    def sketch(self, texts: DataFrame) -> DataFrame:
        """Compute the ``size``, ``fingerprint`` and sketch (``payload``) of each row's shingles."""
        schema = "size long, fingerprint binary, payload binary"
        summary = map_text_chunks(self.similarity.summarize, schema, col("text")).alias(
            "summary"
        )
        return self.store(
            texts.select(*DOC_KEY, summary).select(*DOC_KEY, "summary.*"), "sketches"
        )

    def fold_copies(self, sketches: DataFrame) -> DataFrame:
        """Deduplicate to one ``node`` id per shingle set, with its ``buckets`` and minimum key."""
        deduplicated = (
            sketches.filter("size > 0 AND doc_id IS NOT NULL")
            .groupBy("fingerprint", "size", "payload")
            .agg(*min_key_aggregates())
            .withColumn("node", monotonically_increasing_id())
        )
        buckets = map_text_chunks(self.similarity.bands, "array<long>", col("payload"))
        return self.store(
            deduplicated.withColumn("buckets", buckets), "distinct-sketches"
        )

    def share_buckets(self, distinct_sketches: DataFrame) -> DataFrame:
        """Return the members of every LSH bucket (``group``) that contains more than one node.

        Each row includes the bucket's size (``n``) and smallest node id (``first``).
        """
        banded = distinct_sketches.select("node", explode("buckets").alias("group"))
        aggregates = F.min("node").alias("first"), count("*").alias("n")
        shared_buckets = self.store(
            banded.groupBy("group").agg(*aggregates).filter("n > 1"), "shared-buckets"
        )
        return self.store(banded.join(shared_buckets, "group"), "bucket-members")

    def cluster(
        self, members: DataFrame, distinct_sketches: DataFrame, texts: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Cluster by sketch similarity and return each member's ``component`` and shingle set."""
        # Members of larger buckets are closer to the centre of their near-duplicate group.
        nodes = members.groupBy("node").agg(F.sum("n").alias("centrality"))
        nodes = nodes.withColumn("component", col("node"))
        nodes = self._merge(nodes, self._link_to_firsts(members, distinct_sketches))
        weight = lit(_SKETCH_WEIGHT)
        unmerged = self._unsettled(
            members.join(nodes, "node").withColumn("weight", weight)
        )
        unmerged_flags = unmerged.select(
            "node", lit(True).alias("is_unsettled")
        ).distinct()
        shingle_sets = self._with_sets(
            nodes.join(unmerged_flags, "node", "left"), distinct_sketches, texts
        )
        candidates = self._hopeful(unmerged, shingle_sets.filter("is_unsettled"))
        sketches = distinct_sketches.join(nodes, "node")
        return (
            self._settle(nodes, candidates, sketches, self.similarity.match_sketches),
            shingle_sets,
        )

    def confirm(self, clustered: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Compute each cluster member's exact ``component`` from the full shingle sets."""
        clusters = clustered.select("node", col("component").alias("group"))
        members = shingle_sets.join(clusters, "node").withColumns(
            {"component": col("node"), "weight": 8 * col("size") + _MEMBER_BYTES}
        )
        hubs = self.store(find_group_hubs(members, self.block_bytes), "hubs")
        links = link_around_hubs(members, hubs, self.similarity.match_sets)
        nodes = self._merge(
            members.select("node", "group", "weight", "component"), links
        )
        unmerged = self._unsettled(nodes)
        shingle_sets = self.store(
            shingle_sets.drop("component").join(unmerged, "node"), "unsettled-sets"
        )
        return self._settle(
            nodes,
            self._hopeful(unmerged, shingle_sets),
            shingle_sets,
            self.similarity.match_sets,
        )

    def label(
        self, sketches: DataFrame, distinct_sketches: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Assign each row its ``component_id`` and flag rows with the representative key."""
        nodes = distinct_sketches.select("node", "fingerprint", *DOC_KEY)
        nodes = nodes.join(components.select("node", "component"), "node", "left")
        min_keys = (
            nodes.filter("component IS NOT NULL")
            .groupBy("component")
            .agg(*min_key_aggregates())
        )
        representatives = self.store(
            min_keys.select("component", struct(DOC_KEY).alias("leader")), "leaders"
        )
        representatives_by_fingerprint = (
            nodes.withColumn("component", coalesce("component", "node"))
            .join(representatives, "component", "left")
            .select("fingerprint", coalesce("leader", struct(DOC_KEY)).alias("leader"))
        )
        representative_key = when(
            col("doc_id").isNotNull(), coalesce("leader", struct(DOC_KEY))
        )
        return sketches.join(
            representatives_by_fingerprint, "fingerprint", "left"
        ).select(
            *DOC_KEY,
            col("size").alias("n_shingles"),
            representative_key["doc_id"].alias("component_id"),
            (representative_key == struct(DOC_KEY)).alias("is_leader"),
        )

    def _merge(self, nodes: DataFrame, links: DataFrame) -> DataFrame:
        """Materialize the links, then merge the components they connect.

        Finding and merging links in the same task would need two Python workers per core. The
        extra workers would stay alive, and each would load its own copy of every later model.
        """
        links = self.store(links.select("a", "b"), "links")
        return self.store(merge_components(nodes, links, self.store), "components")

    def _link_to_firsts(
        self, members: DataFrame, distinct_sketches: DataFrame
    ) -> DataFrame:
        def select_sketches(side: str) -> DataFrame:
            sketches = distinct_sketches.select("node", "payload", "size")
            return sketches.toDF(side, f"{side}_sketch", f"{side}_size")

        pairs = (
            members.select("first", "node").toDF("a", "b").filter("a != b").distinct()
        )
        pairs = pairs.join(select_sketches("b"), "b").join(select_sketches("a"), "a")
        input_columns = map(col, ["a_sketch", "b_sketch", "a_size", "b_size"])
        return pairs.filter(
            map_text_chunks(self.similarity.seem_close, "boolean", *input_columns)
        )

    def _with_sets(
        self, nodes: DataFrame, distinct_sketches: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Attach the full shingle set to each node.

        Deduplication already sorts the texts by key, so a sort-merge join adds no extra cost.
        """
        keyed_nodes = nodes.join(distinct_sketches.select("node", *DOC_KEY), "node")
        shingles = map_text_chunks(
            self.similarity.full_sets, "array<long>", col("text")
        )
        shingle_sets = (
            texts.dropDuplicates(DOC_KEY)
            .join(keyed_nodes.hint("merge"), DOC_KEY)
            .withColumn("payload", shingles)
            .withColumn("size", F.size("payload").cast("long"))
        )
        return self.store(shingle_sets.drop("text", *DOC_KEY), "shingle-sets")

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """Return the members of groups that still span multiple components."""
        groups = self.store(
            find_unmerged_groups(members, self.block_bytes), "split-groups"
        )
        unmerged = members.join(groups, "group", "left_semi")
        return self.store(
            unmerged.select("group", "node", "component", "weight"), "unsettled"
        )

    def _settle(
        self,
        nodes: DataFrame,
        candidates: DataFrame,
        payloads: DataFrame,
        matcher: Matcher,
    ) -> DataFrame:
        """Find the remaining links among each group's candidates and return the merged nodes."""
        groups = find_unmerged_groups(candidates, self.block_bytes, col("is_strong"))
        groups = self.store(groups, "split-groups")
        if groups.isEmpty():
            return nodes
        return self._merge(nodes, link_remainder(candidates, groups, payloads, matcher))

    def _hopeful(self, members: DataFrame, shingle_sets: DataFrame) -> DataFrame:
        """Return the members that share enough shingles with other components to be candidates.

        At threshold ``t``, both sets in a matching pair share at least a fraction ``t`` of their
        shingles, and the smaller set at least ``2t / (1 + t)``. ``is_strong`` marks the members
        that meet this stricter bound.
        """
        exploded = shingle_sets.select(
            "node", "component", "size", explode("payload").alias("shingle")
        )
        is_common = (F.min("component") != F.max("component")).alias("is_common")
        common_shingles = self.store(
            exploded.groupBy("shingle").agg(is_common).filter("is_common"), "common"
        )
        threshold_pct = self.similarity.percent
        n_shared = count("*")
        size = F.min("size")
        overlap_flags = (
            exploded.join(common_shingles, "shingle", "left_semi")
            .groupBy("node")
            .agg(
                (100 * n_shared >= threshold_pct * size).alias("is_hopeful"),
                ((100 + threshold_pct) * n_shared >= 2 * threshold_pct * size).alias(
                    "is_strong"
                ),
            )
        )
        return self.store(
            members.join(overlap_flags.filter("is_hopeful"), "node"), "hopeful"
        )
