"""Group merchants by shared agents or groups, and cluster them by hourly traffic profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    sqrt,
    substr,
    when,
    zip_with,
)

from streamwatch.functions.times import hour_of_day
from streamwatch.operators.components import connected_components
from streamwatch.streaming.tables import SnapshotTable
from streamwatch.workspace import materialize

_HOURS = range(24)


def networks(orders: DataFrame) -> DataFrame:
    """Assign each merchant to a network: its connected component over shared agents and groups.

    Agents and groups are modeled as nodes, so the edge count grows linearly rather than
    quadratically with their merchants. The network ID is the smallest merchant ID in the network.
    """
    # Prefix each node ID with its entity type so that IDs of different types cannot collide.
    merchant, agent, group = (
        concat(lit(field[0]), field)
        for field in ("merchant_id", "agent_id", "group_id")
    )
    neighbors = array(coalesce(agent, merchant), coalesce(group, merchant))
    edges = (
        orders.filter("merchant_id IS NOT NULL")
        .select("merchant_id", "agent_id", "group_id")
        .distinct()
        .select(merchant.alias("a"), explode(neighbors).alias("b"))
    )
    members = materialize(
        connected_components(materialize(edges, "merchant-links"))
        .filter(col("node").startswith("m"))
        .select(substr("node", lit(2)).alias("merchant_id"), "component"),
        "network-members",
    )
    network_summary = members.groupBy("component").agg(
        F.min("merchant_id").alias("network_id"), count("*").alias("network_size")
    )
    return members.join(
        materialize(network_summary, "network-names"), "component"
    ).drop("component")


def daily_profiles(orders: DataFrame) -> DataFrame:
    """Return each merchant's order count (``events``) and share per UTC hour (``profile``)."""
    total_events = F.sum("count")
    hourly_shares = [
        F.sum(when(col("hour") == hour, col("count")).otherwise(0)) / total_events
        for hour in _HOURS
    ]
    return (
        orders.dropna(subset=["trade_time", "merchant_id"])
        .groupBy("merchant_id", hour_of_day("trade_time").alias("hour"))
        .count()
        .groupBy("merchant_id")
        .agg(total_events.alias("events"), array(*hourly_shares).alias("profile"))
    )


def cluster_merchants_by_traffic(
    orders: DataFrame,
    centroid_table: SnapshotTable,
    segments: int = 4,
    min_events: int = 50,
) -> DataFrame:
    """Cluster merchants by daily profile with k-means and write centroids to ``centroid_table``.

    ``distance`` is the Euclidean distance from a merchant's profile to its segment's centroid.
    Merchants with fewer than ``min_events`` events have no reliable profile and get a null segment.
    """
    profiles = materialize(daily_profiles(orders), "merchant-profiles")
    has_enough_events = col("events") >= min_events
    features = profiles.filter(has_enough_events).withColumn(
        "features", array_to_vector(col("profile"))
    )
    if features.isEmpty():
        assigned = features.withColumn("segment", lit(0))
    else:
        kmeans = KMeans(k=segments, predictionCol="segment", seed=1, maxIter=50)
        assigned = kmeans.fit(features).transform(features)
    mean_profile = array(*(avg(col("profile")[hour]) for hour in _HOURS))
    centroids = centroid_table.put(
        assigned.groupBy("segment").agg(mean_profile.alias("mean_profile"))
    )
    squared_diffs = zip_with(
        "profile", "mean_profile", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return (
        assigned.join(broadcast(centroids), "segment")
        .select("merchant_id", "events", "segment", distance.alias("distance"))
        .unionByName(
            profiles.filter(~has_enough_events).drop("profile"),
            allowMissingColumns=True,
        )
    )
