"""Keyword alerts and health metrics for polled web pages.

Raw HTML is reduced to a match flag or a digest up front, so it is never shuffled.
Alerts are written as outbox rows; downstream consumers are responsible for delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    last,
    lit,
    sha2,
    struct,
    unhex,
    unix_micros,
    when,
)

from streamwatch.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    floor_div,
    window_index,
    utc_date,
)
from streamwatch.operators.rules import match_rules
from streamwatch.operators.sequences import SequenceSpec, with_previous
from streamwatch.streaming.marks import start_ordered_stream
from streamwatch.streaming.memory import BatchResult, BatchContext, caching
from streamwatch.streaming.runs import RunConfig, Running
from streamwatch.streaming.sinks import Sink
from streamwatch.streaming.tables import AppendTable, UpsertTable

POLL_SECONDS = 300

ALERT = "alert"
NO_MATCH = "no_match"

_POLL_COLUMNS = ("poll_id", "page_id", "url", "fetched_at")
_HEALTH_COUNTS = ("polls", "failed_polls", "missed_polls", "content_changes")
_POLLS_PER_BLOCK = 4096


def _is_successful_poll() -> Column:
    return col("http_status").eqNullSafe(200) & col("html").isNotNull()


def _poll_ordering() -> SequenceSpec:
    """Return the per-page poll ordering, bucketed to handle skew from a heavily polled page."""
    block = struct(
        "fetched_at", floor_div(col("poll_id"), _POLLS_PER_BLOCK).alias("block")
    )
    return SequenceSpec(
        ["page_id"],
        ["fetched_at", "poll_id"],
        [window_index("fetched_at", MINUTE), block],
    )


def keyword_results(polls: DataFrame, phrase: str, subject: str) -> DataFrame:
    """Return each poll's ``outcome``. Matching polls get a subject and their URL as the body."""
    has_phrase = col("html").contains(phrase)
    return polls.select(
        *_POLL_COLUMNS,
        when(has_phrase, subject).alias("subject"),
        when(has_phrase, col("url")).alias("body"),
        when(has_phrase, ALERT).otherwise(NO_MATCH).alias("outcome"),
    )


def keyword_outbox(path: str) -> AppendTable:
    """Return the outbox table, whose alert and no-match partitions are committed together."""
    return AppendTable(path, partition_by=["outcome"])


def start_keyword_alerts(
    polls: DataFrame, sink: Sink, run: RunConfig, phrase: str, subject: str
) -> Running:
    """Start a job that writes each poll once, as either an alert or a no-match result.

    Every poll containing the phrase raises an alert, but redelivered polls are deduplicated
    regardless of age. Processed ids are stored alongside the checkpoint, partitioned by fetch date,
    and each batch reads only the dates it contains. ``RunConfig(every=POLL_SECONDS)`` matches the
    polling interval and is the default in a job file.
    """
    fetch_date = utc_date("fetched_at").alias("fetch_date")
    table_options = {
        "partition_by": ["fetch_date"],
        "schema": polls.select("poll_id", fetch_date).schema,
    }
    processed_table = UpsertTable(
        f"{run.checkpoint}/recorded", lambda ids: ids, **table_options
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with caching() as cache:
            new_polls = cache(batch.distinct())
            if processed_table.batches(spark):
                batch_dates = [
                    row.fetch_date
                    for row in new_polls.select(fetch_date).distinct().collect()
                ]
                processed_ids = processed_table.read(spark).filter(
                    col("fetch_date").isin(batch_dates)
                )
                new_polls = cache(new_polls.join(processed_ids, "poll_id", "left_anti"))
            sink.write(new_polls, batch_id)
            processed_table.write(new_polls.select("poll_id", fetch_date), batch_id)

    return run.start_batches(
        keyword_results(polls, phrase, subject), process_batch, sink
    )


def start_change_alerts(
    polls: DataFrame, sink: Sink, run: RunConfig, phrase: str
) -> Running:
    """Alert when the phrase has appeared or disappeared since a page's last successful poll.

    Failed polls are ignored. Polls are buffered for the allowed lateness; any that are still older
    than their page's latest processed poll are routed to the late output.
    """
    position = struct("fetched_at", "poll_id")

    def process_batch(context: BatchContext, _watermark: Column) -> BatchResult:
        new_polls = context.batch.distinct()
        late_polls = None
        if context.remembered is not None:
            last_positions = context.remembered.select(
                "page_id", position.alias("known")
            )
            joined = new_polls.join(last_positions, "page_id", "left")
            is_newer = col("known").isNull() | (position > col("known"))
            new_polls = joined.filter(is_newer).drop("known")
            late_polls = joined.filter(position < col("known")).drop("known")
        history = context.cache(
            context.with_remembered(new_polls.withColumn("arrived", lit(True)))
        )
        changes = (
            with_previous(history, _poll_ordering(), "showed", col("shows"))
            .filter(col("arrived") & (col("shows") != coalesce("showed", lit(False))))
            .withColumn(
                "change_kind", when(col("shows"), "appeared").otherwise("vanished")
            )
        )
        latest = F.max(struct("fetched_at", "poll_id", "shows")).alias("latest")
        return BatchResult(
            changes.select(*_POLL_COLUMNS, "change_kind"),
            history.groupBy("page_id").agg(latest).select("page_id", "latest.*"),
            late_polls,
        )

    results = polls.filter(_is_successful_poll()).select(
        *_POLL_COLUMNS, col("html").contains(phrase).alias("shows")
    )
    return start_ordered_stream(results, "fetched_at", process_batch, sink, run)


def phrase_sightings(polls: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the matching poll count and the first and last match times per page and phrase."""
    rules = phrases.filter("phrase != ''").select(
        col("phrase_id").alias("rule_id"),
        lit("contains").alias("match_kind"),
        col("phrase").alias("match_text"),
    )
    return (
        match_rules(
            polls.select("poll_id", "page_id", "fetched_at", "html"), "html", rules
        )
        .distinct()
        .groupBy("page_id", col("rule_id").alias("phrase_id"))
        .agg(
            count("*").alias("polls"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def poll_health(polls: DataFrame, period: int = POLL_SECONDS) -> DataFrame:
    """Count total, failed and missed polls and content changes for each page.

    Content is compared by SHA-256 digest. Each poll starts as a single-row run, and runs are merged
    over progressively coarser buckets. This scans the input once and avoids sorting all polls of a
    heavily polled page in one task.
    """
    digest = when(_is_successful_poll(), unhex(sha2("html", 256))).alias("digest")
    minute, block = _poll_ordering().stretches
    position = struct(unix_micros("fetched_at").alias("time"), "poll_id", "url")
    content = when(col("digest").isNotNull(), struct("fetched_at", "poll_id", "digest"))
    runs = (
        polls.select(*_POLL_COLUMNS, digest)
        .distinct()
        .withColumns(
            {
                "minute": minute,
                "block": block,
                **dict.fromkeys(["first", "last"], position),
                **dict.fromkeys(["first_good", "last_good"], content),
                "polls": lit(1),
                "failed_polls": col("digest").isNull().cast("int"),
                **dict.fromkeys(["missed_polls", "content_changes"], lit(0)),
            }
        )
    )
    for bucket_columns in (["minute", "block"], ["minute"], []):
        runs = _merge_runs(runs, ["page_id", *bucket_columns], period)
    return runs.select("page_id", col("last.url").alias("last_url"), *_HEALTH_COUNTS)


def _merge_runs(runs: DataFrame, keys: list[str], period: int) -> DataFrame:
    """Merge runs by key, adding the missed polls and content changes between adjacent runs."""
    window = Window.partitionBy(*keys).orderBy("first")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    gap = col("first.time") - lag("last.time").over(window)
    missed = greatest(floor_div(gap, period * MICROS_PER_SECOND) - 1, lit(0))
    previous_digest = last("last_good.digest", ignorenulls=True).over(preceding_window)
    changed = when(col("first_good.digest") != previous_digest, 1).otherwise(0)
    boundary_counts = {"missed_polls": missed, "content_changes": changed}
    return (
        runs.withColumns(
            {name: col(name) + increment for name, increment in boundary_counts.items()}
        )
        .groupBy(*keys)
        .agg(
            *(F.min(name).alias(name) for name in ("first", "first_good")),
            *(F.max(name).alias(name) for name in ("last", "last_good")),
            *(F.sum(name).alias(name) for name in _HEALTH_COUNTS),
        )
    )
