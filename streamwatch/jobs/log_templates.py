"""Mine templates from log lines and detect new ones.

Tokens that contain a digit are masked first. Variable *words* are then inferred in two ways.
A field (a word delimited by punctuation, as in ``ERROR [router]``) is masked everywhere once it
has enough distinct values, so rare lines benefit from what common lines reveal. Patterns that
differ in only one word are merged by masking that word, provided there are enough of them. This
step repeats until convergence, masking one variable per iteration. Finally, a rare template is
merged into a common one if it is an extended or truncated version of it.

Mining runs on distinct patterns rather than raw lines and avoids pairwise comparison: each
pattern emits the hashes of its candidate parent templates, which are then counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    bit_xor,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    get,
    left,
    lit,
    map_keys,
    max_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from streamwatch.functions.json_text import parse_wrapped, unwrap
from streamwatch.functions.text import decode_utf8
from streamwatch.operators.decoding import evaluate_once
from streamwatch.streaming.memory import (
    BatchResult,
    BatchContext,
    start_stateful_stream,
)
from streamwatch.streaming.runs import RunConfig, Running
from streamwatch.streaming.sinks import Sink
from streamwatch.workspace import Store, materialize, scratch

WILDCARD = "<*>"
MIN_DISTINCT_WORDS = 5

_LETTER = r"[\p{L}\p{M}_\uFFFD]"
_WORD_WITH_DIGITS = rf"(?<!{_LETTER}){_LETTER}*+\d(?:[-.:]?+\d|{_LETTER})*+"
_TOKEN = rf"(?s)<\*>|{_LETTER}++|(?:(?!<\*>|{_LETTER}).)++"
# Matches a line's leading timestamp, severity and optional bracketed source.
_HEADER = r"^[-\d]{10}[ T][\d:.,]++Z? ([A-Z]++)(?: \[[^\]]*+\])?"

# Severities distinguish templates, no matter how many of them share the same message text.
_SEVERITIES = ("TRACE", "DEBUG", "INFO", "WARN", "ERROR", "FATAL")

# Minimum number of literal words a template needs before longer variants can merge into it.
_MIN_INFORMATIVE_WORDS = 3


def extract_line_patterns(messages: DataFrame, is_new: Column) -> DataFrame:
    """Return each non-blank log line in the template catalog schema, with digits normalized.

    A JSON object yields one line: its ``level`` plus the first line of ``msg`` or ``message``, or
    its keys if it has neither. Other JSON values are dropped as metadata, as are the timestamp and
    source of a plain-text line, so both formats of a message map to the same template.
    """
    text = col("text")
    broker_time = col("broker_time")
    members = unwrap(col("parsed"))
    first_line = substring_index(coalesce(members["msg"], members["message"]), "\n", 1)
    keys = sort_array(map_keys(members))
    key_pattern = array_join(transform(keys, lambda key: concat(key, lit(": 0"))), ", ")
    body = when(
        first_line.isNotNull(), concat_ws(" ", members["level"], first_line)
    ).otherwise(coalesce(key_pattern, text))
    parsed = when(text.startswith("{"), parse_wrapped(text))
    decoded = messages.withColumn("text", decode_utf8(col("msg_value")))
    return (
        evaluate_once(decoded, {"parsed": parsed})
        .withColumn("line", explode(split(body, "\n")))
        .filter(trim("line") != "")
        .withColumn("line", regexp_replace("line", _HEADER, "$1"))
        .select(
            regexp_replace("line", r"\d+", "0").alias("template"),
            lit(1).cast("bigint").alias("lines"),
            broker_time.alias("first_seen"),
            broker_time.alias("last_seen"),
            is_new.alias("is_new"),
        )
    )


def learn_templates(
    patterns: DataFrame, variety: int = MIN_DISTINCT_WORDS, store: Store = materialize
) -> DataFrame:
    """Build the catalog: one row per ``template`` with its line count and first/last seen times.

    A word is masked if at least ``variety`` distinct words occur in its position, or if the
    resulting template already exists. A template ``is_new`` only if all of its patterns are new.
    """
    masked = regexp_replace("template", _WORD_WITH_DIGITS, WILDCARD)
    with scratch(patterns.sparkSession) as store_temp:
        catalog = store_temp(
            _aggregate_by_template(
                _aggregate_by_template(patterns).withColumn("template", masked)
            ),
            "log-shapes",
        )
        catalog = store_temp(
            _aggregate_by_template(_mask_fields(catalog, variety)), "log-shapes"
        )
        row_counts = [catalog.count()]
        while len(row_counts) < 2 or row_counts[-1] < row_counts[-2]:
            catalog = store_temp(
                _aggregate_by_template(_generalise(catalog, variety)), "log-shapes"
            )
            row_counts.append(catalog.count())
        return store(
            _aggregate_by_template(_merge_rare_variants(catalog, variety)),
            "log-templates",
        )


def start_template_watch(
    messages: DataFrame, sink: Sink, run: RunConfig, variety: int = MIN_DISTINCT_WORDS
) -> Running:
    """Maintain the template catalog and emit templates not seen in any earlier batch."""

    def process_batch(ctx: BatchContext) -> BatchResult:
        catalog = learn_templates(ctx.with_remembered(ctx.batch), variety, ctx.store)
        return BatchResult(
            catalog.filter("is_new"), catalog.withColumn("is_new", lit(False))
        )

    return start_stateful_stream(
        extract_line_patterns(messages, lit(True)), process_batch, sink, run
    )


def _aggregate_by_template(patterns: DataFrame) -> DataFrame:
    return patterns.groupBy("template").agg(
        F.sum("lines").alias("lines"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        bool_and("is_new").alias("is_new"),
    )


def _tokenize_template() -> Column:
    """Split ``template`` into wildcard, word and separator tokens."""
    return regexp_extract_all("template", lit(_TOKEN), 0)


def _is_word(token: Column) -> Column:
    return token.rlike(f"^{_LETTER}") & ~token.isin(*_SEVERITIES)


def _mask_fields(catalog: DataFrame, variety: int) -> DataFrame:
    """Mask fields that have at least ``variety`` distinct values or already hold a wildcard.

    A field is keyed by the preceding word and punctuation, and by the following character.
    """

    def field_key(pos: Column) -> Column:
        label, left_delimiter, next_token = (
            get("pieces", pos + offset) for offset in (-2, -1, 1)
        )
        right_delimiter = coalesce(left(next_token, lit(1)), lit(" "))
        return when(
            ~left_delimiter.endswith(" ") & (label != WILDCARD),
            concat(label, left_delimiter, right_delimiter),
        )

    word = col("word")
    tokenized = catalog.withColumns(
        {"pieces": _tokenize_template(), "shape": xxhash64("template")}
    )
    field_values = (
        tokenized.select("shape", "pieces", posexplode("pieces").alias("place", "word"))
        .select("shape", "place", "word", field_key(col("place")).alias("field"))
        .filter(col("field").isNotNull() & (_is_word(word) | (word == WILDCARD)))
    )
    variable_fields = (
        field_values.groupBy("field")
        .agg(
            ((count_distinct(word) >= variety) | bool_or(word == WILDCARD)).alias(
                "varies"
            )
        )
        .filter("varies")
    )
    mask_positions = (
        field_values.join(variable_fields, "field")
        .groupBy("shape")
        .agg(collect_list("place").alias("places"))
    )
    masked = transform(
        "pieces",
        lambda token, pos: when(array_contains("places", pos), WILDCARD).otherwise(
            token
        ),
    )
    return tokenized.join(mask_positions, "shape", "left").withColumn(
        "template", array_join(masked, "")
    )


def _with_shape(catalog: DataFrame) -> DataFrame:
    token_hashes = transform(
        _tokenize_template(), lambda token, pos: xxhash64(pos, token)
    )
    template_hash = aggregate(
        token_hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    return catalog.withColumn("shape", template_hash)


def _parent_hashes(catalog: DataFrame) -> DataFrame:
    """For each pattern and word, hash the template obtained by masking all occurrences of the word.

    A template's hash is the XOR of its token hashes, so replacing a word costs O(1) per
    occurrence, regardless of line length.
    """
    pos, word = col("place"), col("word")
    hash_delta = xxhash64(pos, word).bitwiseXOR(xxhash64(pos, lit(WILDCARD)))
    return (
        catalog.select("shape", posexplode(_tokenize_template()).alias("place", "word"))
        .filter(_is_word(word))
        .groupBy("shape", "word")
        .agg(col("shape").bitwiseXOR(bit_xor(hash_delta)).alias("parent"))
    )


def _generalise(catalog: DataFrame, variety: int) -> DataFrame:
    """Mask at most one word per pattern: the one whose parent template has the highest support."""
    patterns = _with_shape(catalog)
    parents = _parent_hashes(patterns)
    accepted_parents = (
        parents.select("parent", lit(1).alias("support"))
        .union(patterns.select("shape", lit(variety - 1)))
        .groupBy("parent")
        .agg(F.sum("support").alias("support"))
        .filter(col("support") >= variety)
    )
    words_to_mask = (
        parents.join(accepted_parents, "parent")
        .groupBy("shape")
        .agg(max_by("word", struct("support", "parent")).alias("word"))
    )
    masked = transform(
        _tokenize_template(),
        lambda token: when(token == col("word"), WILDCARD).otherwise(token),
    )
    return patterns.join(words_to_mask, "shape", "left").withColumn(
        "template", array_join(masked, "")
    )


def _merge_rare_variants(catalog: DataFrame, variety: int) -> DataFrame:
    """Map each template with fewer than ``variety`` lines to a matching common template, if any.

    Candidates are joined on ``before``, the hash of the tokens preceding a position. They match if
    the common template ends there in the same token or a wildcard, or the rare one is truncated.
    """
    token = col("piece")
    is_last = col("is_last")
    is_rare = col("lines") < variety
    token_hash = xxhash64("place", token)
    prefix_window = Window.partitionBy("shape").orderBy("place")
    patterns = _with_shape(catalog)
    tokens = (
        patterns.select("shape", "lines", _tokenize_template().alias("pieces"))
        .select("*", posexplode("pieces").alias("place", "piece"))
        .select("shape", "lines", "place", token, size("pieces").alias("size"))
        .withColumn("is_last", col("place") == col("size") - 1)
        .withColumn(
            "before", bit_xor(token_hash).over(prefix_window).bitwiseXOR(token_hash)
        )
        .withColumn("words", count_if(_is_word(token)).over(prefix_window))
    )
    is_extendable = is_last & (col("words") >= _MIN_INFORMATIVE_WORDS)
    common_prefixes = (
        tokens.filter(~is_rare)
        .groupBy("before", token.alias("known"), is_extendable.alias("is_open"))
        .agg(F.max(struct("lines", "shape")).alias("host"))
    )
    token_matches = col("known").isin(WILDCARD, token)
    is_truncated = is_last & (token_matches | col("known").startswith(token))
    merge_targets = (
        tokens.filter(is_rare)
        .join(common_prefixes, "before")
        .filter((col("is_open") & token_matches) | is_truncated)
        .groupBy("shape")
        .agg(F.max(struct("place", "host"))["host"]["shape"].alias("host"))
        .join(patterns.select("shape", "template").toDF("host", "adopted"), "host")
    )
    return patterns.join(merge_targets, "shape", "left").withColumn(
        "template", coalesce("adopted", "template")
    )
