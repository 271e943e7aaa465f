"""Order ingestion: message parsing, validation, archiving and schema drift detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    btrim,
    col,
    count,
    element_at,
    explode,
    lit,
    octet_length,
    reverse,
    when,
)

from streamwatch.functions.json_text import (
    LONG,
    MONEY,
    TEXT,
    TIME,
    mask_json_values,
    try_decode_utf8,
)
from streamwatch.functions.times import HOUR, floor_time, utc_date
from streamwatch.operators.decoding import (
    evaluate_once,
    with_json_members,
    with_json_outline,
)
from streamwatch.schemas import MESSAGE_POSITION, ORDER_FIELDS
from streamwatch.streaming.runs import RunConfig, Running
from streamwatch.streaming.sinks import Sink
from streamwatch.streaming.tables import AppendTable

VALID = "valid"
QUARANTINE = "quarantine"

_FIELD_TYPES = {**dict.fromkeys(ORDER_FIELDS, TEXT), "money": MONEY, "trade_time": TIME}


def _with_members(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    return with_json_members(
        messages, "msg_value", [(field, _FIELD_TYPES[field]) for field in fields]
    )


def _parse_field(field: str) -> Column:
    return _FIELD_TYPES[field].read(col("members")[field])


def _select_typed_fields(
    parsed: DataFrame, fields: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    return evaluate_once(
        parsed, {field: _parse_field(field) for field in fields}
    ).select(*keep, *fields)


def decode_orders(messages: DataFrame) -> DataFrame:
    """Parse each message into the nine typed order fields; an invalid value nulls only its field.

    ``money_long`` is the value a consumer would get by declaring ``money`` as a long, which is
    null even for ``1.00``.
    """
    return with_json_members(
        messages, "msg_value", [*_FIELD_TYPES.items(), ("money", LONG)]
    ).select(
        *MESSAGE_POSITION,
        *(_parse_field(field).alias(field) for field in ORDER_FIELDS),
        LONG.read(col("members.money")).alias("money_long"),
    )


def parse_order_fields(
    messages: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``keep`` envelope columns and typed, nullable ``fields`` for every message."""
    return _select_typed_fields(_with_members(messages, fields), fields, keep)


def parse_order_objects(
    messages: DataFrame, fields: Sequence[str] = ORDER_FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Like ``parse_order_fields``, but keep only messages that contain a JSON object."""
    return _select_typed_fields(
        _with_members(messages, fields).filter("members IS NOT NULL"), fields, keep
    )


def parse_timestamped_orders(
    messages: DataFrame, fields: Sequence[str] = ORDER_FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Like ``parse_order_objects``, but keep only messages with a valid ``trade_time``."""
    selected_fields = list(dict.fromkeys([*fields, "trade_time"]))
    return parse_order_objects(messages, selected_fields, keep).filter(
        "trade_time IS NOT NULL"
    )


def order_events(messages: DataFrame) -> DataFrame:
    """Parse the typed order events that most jobs consume, with broker time as ``arrival_time``."""
    orders = parse_order_objects(messages, keep=["broker_time"])
    return orders.select(*ORDER_FIELDS, col("broker_time").alias("arrival_time"))


def validate(messages: DataFrame) -> DataFrame:
    """Add a ``route`` and any validation failure ``reason``, leaving each message unchanged."""
    payload = col("msg_value")
    is_blank = btrim(payload.cast("string"), lit(" \t\r\n")) == ""
    reason = (
        when(
            col("members").isNull(),
            when(payload.isNull() | is_blank, "empty").otherwise("malformed"),
        )
        .when(col("members.trade_time").isNull(), "missing_time")
        .when(_parse_field("trade_time").isNull(), "bad_time")
        .when(
            col("members.money").isNotNull() & _parse_field("money").isNull(),
            "bad_money",
        )
    )
    return (
        _with_members(messages, ["money", "trade_time"])
        .select(*messages.columns, reason.alias("reason"))
        .withColumn("route", when(col("reason").isNull(), VALID).otherwise(QUARANTINE))
    )


def routed_table(path: str) -> AppendTable:
    """Return a table whose valid and quarantine partitions are committed together."""
    return AppendTable(path, partition_by=["route"])


def start_validation(messages: DataFrame, sink: Sink, run: RunConfig) -> Running:
    """Route every message to either the valid output or the quarantine."""
    return run.start(validate(messages), sink)


def quarantine_report(routed: DataFrame) -> DataFrame:
    """Return the topic position, failure reason and payload size of each quarantined message."""
    return routed.filter(col("route") == QUARANTINE).select(
        *MESSAGE_POSITION,
        "broker_time",
        "reason",
        octet_length("msg_value").alias("value_bytes"),
    )


def archive_table(path: str) -> AppendTable:
    """Return the order archive table, partitioned by trade date."""
    return AppendTable(path, partition_by=["trade_date"])


def start_archive(messages: DataFrame, sink: Sink, run: RunConfig) -> Running:
    """Archive every timestamped order with its partition and offset, regardless of lateness."""
    orders = parse_timestamped_orders(messages, keep=[*MESSAGE_POSITION, "broker_time"])
    return run.start(orders.withColumn("trade_date", utc_date("trade_time")), sink)


def control_totals(archive: DataFrame) -> DataFrame:
    """Compute counts, amounts and offset ranges per date and partition for topic reconciliation."""
    return archive.groupBy("trade_date", "partition_id").agg(
        count("*").alias("events"),
        F.sum("money").alias("money_sum"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """Count JSON objects per hour, top-level field and JSON type.

    A missing declared field is reported as ``absent``; for duplicate keys, the last one is used.
    Messages are first grouped by their value-masked JSON, so only a few skeletons need parsing.
    """
    declared_fields = lit(list(ORDER_FIELDS))
    pos_from_end = array_position(reverse("names"), col("field_name")).cast("int")
    json_type = when(pos_from_end > 0, element_at("kinds", -pos_from_end)).otherwise(
        "absent"
    )
    skeleton_counts = messages.groupBy(
        floor_time("broker_time", HOUR).alias("hour_start"),
        mask_json_values(try_decode_utf8(col("msg_value"))).alias("skeleton"),
    ).agg(count("*").alias("messages"))
    return (
        with_json_outline(skeleton_counts, "skeleton")
        .filter("names IS NOT NULL")
        .withColumn("field_name", explode(array_union("names", declared_fields)))
        .groupBy("hour_start", "field_name", json_type.alias("json_kind"))
        .agg(F.sum("messages").alias("messages"))
        .withColumn("is_declared", col("field_name").isin(*ORDER_FIELDS))
    )
