"""Watchlist filtering, CDC replication, change history and auditing for the merchant table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    nullif,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from streamwatch.functions.times import MICROS_PER_SECOND, MINUTE, floor_div
from streamwatch.operators.sequences import (
    SequenceSpec,
    with_previous,
    with_running_sum,
)
from streamwatch.schemas import WATCHED
from streamwatch.streaming.runs import RunConfig, Running
from streamwatch.streaming.sinks import Sink
from streamwatch.streaming.tables import INITIAL_BATCH, UpsertTable
from streamwatch.workspace import materialize

# Sentinel effective time for the initial snapshot; sorts before every edit.
_MIN_TICK = -(2**62)


def filter_watched_listings(merchants: DataFrame) -> DataFrame:
    """Return the listings that mark their merchant as watched.

    The equality predicate is pushed down to the database, which may ignore trailing spaces.
    The regex is evaluated in Spark and enforces an exact match.
    """
    org_type = col("org_type")
    return merchants.filter((org_type == WATCHED) & org_type.rlike(rf"\A{WATCHED}\z"))


def filter_by_watched_merchants(df: DataFrame, merchants: DataFrame) -> DataFrame:
    """Keep rows whose ``merchant_id`` is watched; multiple listings do not duplicate rows."""
    watched_ids = filter_watched_listings(merchants).select("merchant_id").distinct()
    return df.join(watched_ids, "merchant_id", "left_semi").select(*df.columns)


def watched_listings(merchants: DataFrame) -> DataFrame:
    """Select watched listings for a shared snapshot, so monitors need not query the database."""
    return filter_watched_listings(merchants).select("id", "org_type", "merchant_id")


def _get_latest_edits(edits: DataFrame) -> DataFrame:
    version = struct("edited_at", "edit_id", "edit_kind", "org_type", "merchant_id")
    return (
        edits.groupBy("id")
        .agg(F.max(version).alias("version"))
        .select("id", "version.*")
    )


def replica_table(path: str) -> UpsertTable:
    """Return a replica of the merchant table that stores the latest edit for each row.

    Deletes are kept as tombstones so that an older, late-arriving edit cannot restore a row.
    """
    return UpsertTable(path, _get_latest_edits)


def _snapshot_to_inserts(merchants: DataFrame) -> DataFrame:
    return merchants.select(
        "id",
        lit(None).cast("timestamp").alias("edited_at"),
        lit(None).cast("bigint").alias("edit_id"),
        lit("insert").alias("edit_kind"),
        "org_type",
        "merchant_id",
    )


def start_replication(
    merchants: DataFrame, edits: DataFrame, sink: Sink, run: RunConfig
) -> Running:
    """Write the initial snapshot to a ``replica_table``, then upsert the stream of edits."""
    initial_inserts = _snapshot_to_inserts(merchants)
    sink.write(initial_inserts, INITIAL_BATCH)
    return run.start(edits.select(*initial_inserts.columns), sink)


def apply_edits(merchants: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the merchant table with ``edits`` applied."""
    return current_rows(
        _get_latest_edits(_snapshot_to_inserts(merchants).unionByName(edits))
    )


def current_rows(replica: DataFrame) -> DataFrame:
    """Return the non-deleted rows of a ``replica_table``, each with the ID of its latest edit."""
    return replica.filter(col("edit_kind") != "delete").select(
        "id", "org_type", "merchant_id", col("edit_id").alias("last_edit_id")
    )


def listing_changes(
    merchants: DataFrame, edits: DataFrame, effective_time: Column
) -> DataFrame:
    """Compute the net ``change`` in each merchant's watched listing count at each ``tick``.

    A tick is ``effective_time`` (derived from ``edited_at``) in epoch microseconds. Edits with the
    same tick are applied together. The initial snapshot gets a sentinel tick before all others.
    """
    watched_merchant_id = when(col("org_type") == WATCHED, col("merchant_id"))
    latest_watched_id = max_by(
        when(col("edit_kind") != "delete", watched_merchant_id),
        struct("edited_at", "edit_id"),
    )
    listing_states = (
        edits.groupBy("id", unix_micros(effective_time).alias("tick"))
        .agg(latest_watched_id.alias("watches"))
        .union(merchants.select("id", lit(_MIN_TICK), watched_merchant_id))
    )

    def build_delta(merchant_col: str, change: int) -> Column:
        return struct(
            col(merchant_col).alias("merchant_id"), lit(change).alias("change")
        )

    return (
        with_previous(listing_states, _tick_ordering("id"), "watched", col("watches"))
        .select(
            "tick", inline(array(build_delta("watches", 1), build_delta("watched", -1)))
        )
        .filter("merchant_id IS NOT NULL")
        .groupBy("merchant_id", "tick")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
    )


def _tick_ordering(key: str, tick_col: str = "tick") -> SequenceSpec:
    return SequenceSpec(
        [key], [tick_col], [floor_div(col(tick_col), MINUTE * MICROS_PER_SECOND)]
    )


def watch_periods(merchants: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each contiguous period in which a merchant was watched; a null bound is open-ended."""
    changes = materialize(
        listing_changes(merchants, edits, col("edited_at")), "listing-changes"
    )
    listing_count = col("listings")
    transitions = with_running_sum(
        changes, _tick_ordering("merchant_id"), "listings", col("change")
    ).filter((listing_count == 0) | (listing_count == col("change")))
    reversed_transitions = transitions.withColumn("countdown", -col("tick"))
    return (
        with_previous(
            reversed_transitions,
            _tick_ordering("merchant_id", "countdown"),
            "ends",
            col("tick"),
        )
        .filter(listing_count > 0)
        .select(
            "merchant_id",
            timestamp_micros(nullif("tick", lit(_MIN_TICK))).alias("watched_from"),
            timestamp_micros("ends").alias("watched_until"),
        )
    )


def audit(orders: DataFrame, merchants: DataFrame) -> DataFrame:
    """Report, per merchant, whether the monitor's join preserves, duplicates or drops its orders.

    Both tables are counted in a single aggregation, without running the join.
    """
    is_listing = col("is_listing")
    finding = (
        when(col("listings") == 0, "unlisted")
        .when(col("watched_listings") == 0, "not_watched")
        .when(col("events") == 0, "no_orders")
        .when(col("watched_listings") > 1, "multiplied")
        .otherwise("ok")
    )
    return (
        merchants.select("merchant_id", "org_type", lit(True).alias("is_listing"))
        .unionByName(orders.select("merchant_id"), allowMissingColumns=True)
        .filter("merchant_id IS NOT NULL")
        .groupBy("merchant_id")
        .agg(
            count_if(is_listing.isNull()).alias("events"),
            count(is_listing).alias("listings"),
            count_if(col("org_type") == WATCHED).alias("watched_listings"),
        )
        .withColumn("joined_rows", col("events") * col("watched_listings"))
        .withColumn("finding", finding)
    )
