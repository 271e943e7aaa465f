"""Word counts over text streams. Lines are tokenized by splitting on blanks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    current_timestamp,
    desc,
    explode,
    lit,
    split,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from streamwatch.functions.text import split_on_blanks
from streamwatch.functions.times import MINUTE, floor_time
from streamwatch.operators.ranking import summarize_frequent_items, get_top_n_per_key
from streamwatch.operators.windows import collect_time_literal, count_by_window
from streamwatch.streaming.memory import (
    BatchResult,
    BatchContext,
    start_stateful_stream,
)
from streamwatch.streaming.runs import RunConfig, Running
from streamwatch.streaming.sinks import Sink
from streamwatch.streaming.tables import UpsertTable

WINDOW_SECONDS = 5


def explode_words(lines: DataFrame) -> DataFrame:
    """Explode ``line_text`` into one row per ``word``, keeping empty words and other columns."""
    tokens = split_on_blanks(col("line_text"))
    return lines.withColumn("word", explode(tokens)).drop("line_text")


def window_word_counts(lines: DataFrame, width: int = WINDOW_SECONDS) -> DataFrame:
    """Count occurrences of each word per ``received_at`` window."""
    return count_by_window(explode_words(lines), "received_at", width, ["word"])


def start_window_counts(
    lines: DataFrame, sink: Sink, run: RunConfig, width: int = WINDOW_SECONDS
) -> Running:
    """Emit a window's final word counts once a later line advances the watermark past it."""
    return run.start(
        window_word_counts(run.watermark(lines, "received_at"), width), sink
    )


def start_wall_clock_counts(
    lines: DataFrame,
    sink: Sink,
    run: RunConfig,
    width: int = WINDOW_SECONDS,
    early: bool = False,
) -> Running:
    """Count words in processing-time windows, firing each once even if the source goes idle.

    Lines are assigned their batch timestamp. A heartbeat of one null row per second keeps the
    watermark advancing, which avoids per-word timers and preserves map-side aggregation.
    With ``early``, a word's partial count is emitted on every update rather than once when its
    window closes.
    """
    heartbeat = (
        lines.sparkSession.readStream.format("rate").option("numPartitions", 1).load()
    )
    timestamped = (
        lines.select("line_text")
        .union(heartbeat.select(lit(None).cast("string")))
        .withColumn("received_at", current_timestamp())
        .withWatermark("received_at", "0 seconds")
    )
    job = run.start(
        window_word_counts(timestamped, width), sink, "update" if early else "append"
    )
    return replace(job, finishers=[lambda: _await_last_window(job.queries[0], width)])


def _await_last_window(query: StreamingQuery, width: int) -> None:
    """Block until the source is drained and the watermark has passed the last window with data."""

    def to_window_index(timestamp: str) -> float:
        return datetime.fromisoformat(timestamp).timestamp() // width

    while not query.awaitTermination(0.1):
        progress = query.recentProgress
        if progress and not progress[-1].sources[0].numInputRows:
            event_times = [
                batch.eventTime for batch in progress if batch.sources[0].numInputRows
            ]
            first_open_window = to_window_index(progress[-1].eventTime["watermark"])
            if all(
                to_window_index(stats["max"]) < first_open_window
                for stats in event_times
                if "max" in stats
            ):
                return


def _make_count_merger(*keys: str) -> Callable[[DataFrame], DataFrame]:
    return lambda counts: counts.groupBy(*keys).agg(F.sum("cnt").alias("cnt"))


def totals_table(path: str) -> UpsertTable:
    """Return the table of total counts per word."""
    return UpsertTable(path, _make_count_merger("word"))


def start_running_totals(texts: DataFrame, sink: Sink, run: RunConfig) -> Running:
    """Split each ``text`` into lines and add their word counts to a ``totals_table``."""
    lines = texts.select(explode(split("text", "\n")).alias("line_text"))
    return run.start_batches(
        lines,
        lambda batch, batch_id: sink.write(
            explode_words(batch).withColumn("cnt", lit(1)), batch_id
        ),
        sink,
    )


def _get_latest_rankings(rankings: DataFrame) -> DataFrame:
    latest = F.max(struct("revision", "word", "cnt")).alias("newest")
    latest_per_rank = rankings.groupBy("window_start", "place").agg(latest)
    return latest_per_rank.select("window_start", "place", "newest.*")


def ranking_table(path: str) -> UpsertTable:
    """Return the table holding the latest ``revision`` of each minute's ranking."""
    return UpsertTable(path, _get_latest_rankings)


def start_top_words(
    lines: DataFrame, sink: Sink, run: RunConfig, size: int = 10
) -> Running:
    """Maintain each minute's most frequent non-empty words in a ``ranking_table``.

    Full counts are stored alongside the checkpoint. Each batch re-ranks only the minutes it
    contains and skips reading counts from before the earliest of them.
    """
    counts_table = UpsertTable(
        f"{run.checkpoint}/counts", _make_count_merger("window_start", "word")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        counts_table.write(
            explode_words(batch).filter("word != ''").withColumn("cnt", lit(1)),
            batch_id,
        )
        earliest = collect_time_literal(batch, F.min("window_start"))
        recent_counts = counts_table.read(batch.sparkSession).filter(
            col("window_start") >= earliest
        )
        affected_counts = recent_counts.join(
            batch.select("window_start").distinct(), "window_start", "left_semi"
        )
        ranked = get_top_n_per_key(
            affected_counts, ["window_start"], [desc("cnt"), asc("word")], size
        )
        sink.write(
            ranked.withColumn("revision", lit(batch_id).cast("bigint")), batch_id
        )

    minute = floor_time("received_at", MINUTE).alias("window_start")
    return run.start_batches(lines.select(minute, "line_text"), process_batch, sink)


def start_frequent_words(
    lines: DataFrame, sink: Sink, run: RunConfig, one_in: int = 1000
) -> Running:
    """After each batch, emit non-empty words with an overall frequency of at least ``1 / one_in``.

    State is limited to ``4 * one_in`` counters. Estimates never overcount, and they undercount by
    less than a quarter of the threshold, so no frequent word is missed and none below half the
    threshold is reported.
    """
    capacity = 4 * one_in

    def process_batch(context: BatchContext) -> BatchResult:
        words = explode_words(context.batch).filter("word != ''")
        word_and_total_keys = explode(array("word", lit(None))).alias("word")
        counts = context.with_remembered(
            words.select(word_and_total_keys, lit(1).alias("cnt"))
        )
        summary = context.cache(
            summarize_frequent_items(counts, "word", "cnt", capacity)
        )
        total = col("total_words")
        frequent_words = (
            summary.filter("word IS NOT NULL")
            .withColumn(
                "total_words", summary.filter("word IS NULL").select("cnt").scalar()
            )
            .filter(col("cnt") + total / capacity >= total / one_in)
            .withColumnRenamed("cnt", "cnt_estimate")
        )
        return BatchResult(frequent_words, summary)

    return start_stateful_stream(lines.select("line_text"), process_batch, sink, run)
