"""Queries on text lines, documents and polled web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from streamwatch.jobs import pages, words
from streamwatch.plans.replay import ReplayContext
from streamwatch.sources.tables import read_table
from streamwatch.streaming.runs import StopCondition
from streamwatch.streaming.tables import SnapshotTable

# The phrase to watch for ("special types of work") and the subject line of its alert.
WATCHED_PHRASE = "特殊工种"
ALERT_SUBJECT = "特殊工种公告出来了！！！"


def window_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in five-second windows based on each line's recorded arrival time.

    Using the recorded time instead of processing time makes replays deterministic.
    """
    replay = ReplayContext(spark, data_dir)
    lines = replay.stream("text_lines", spread=True)
    return replay.run(
        words.start_window_counts, lines, until=StopCondition.END_OF_INPUT
    )


def wall_clock_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in five-second processing-time windows, waiting for the last one to close.

    This suits live input without timestamps. The windows depend on when the query runs.
    """
    replay = ReplayContext(spark, data_dir)
    lines = replay.stream("text_lines", spread=True)
    return replay.run(
        words.start_wall_clock_counts, lines, until=StopCondition.END_OF_INPUT
    )


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running count of each word across all documents.

    Totals are stored in a table rather than in streaming state, so the vocabulary can be unbounded.
    """
    replay = ReplayContext(spark, data_dir)
    documents = replay.stream("documents", spread=True)
    return replay.run(words.start_running_totals, documents, into=words.totals_table)


def top_words_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per minute.

    These show what is trending in the stream. A minute's ranking is replaced when more data
    arrives for that minute.
    """
    replay = ReplayContext(spark, data_dir)
    lines = replay.stream("text_lines", spread=True)
    return replay.run(words.start_top_words, lines, into=words.ranking_table).drop(
        "revision"
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (words reaching 0.1% of the stream) using a fixed number of counters.

    An unbounded stream keeps adding new words, so exact counts would need unbounded storage.
    """
    replay = ReplayContext(spark, data_dir)
    lines = replay.stream("text_lines", spread=True)
    return replay.run(words.start_frequent_words, lines, into=SnapshotTable)


def page_keyword_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for every poll whose HTML contains the watched phrase.

    This replaces checking a page manually for a notice. Alerts repeat for as long as the phrase
    remains on the page.
    """
    replay = ReplayContext(spark, data_dir)
    results = replay.run(
        pages.start_keyword_alerts,
        replay.stream("page_polls"),
        into=pages.keyword_outbox,
        phrase=WATCHED_PHRASE,
        subject=ALERT_SUBJECT,
    )
    return results.filter(col("outcome") == pages.ALERT).drop("outcome")


def page_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polls at which the watched phrase appeared on or disappeared from a page.

    This is for recipients who want one alert per change rather than one per poll.
    """
    replay = ReplayContext(spark, data_dir)
    polls = replay.stream("page_polls")
    return replay.run(
        pages.start_change_alerts,
        polls,
        until=StopCondition.END_OF_INPUT,
        phrase=WATCHED_PHRASE,
    )


def page_phrase_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when and how often each watched phrase was found on each page.

    All phrases in the table are matched in a single pass over the HTML.
    """
    polls = read_table(spark, data_dir, "page_polls")
    return pages.phrase_sightings(polls, read_table(spark, data_dir, "watch_phrases"))


def page_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed polls, missed polls and content changes per page.

    The absence of alerts is only meaningful while the page is being fetched successfully.
    """
    return pages.poll_health(read_table(spark, data_dir, "page_polls"))
