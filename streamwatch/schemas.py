"""Input table schemas and the code values used in their columns."""

REQUEST = "1"
COMPLETION = "2"
WATCHED = "1"

ORDER_FIELDS = (
    "id",
    "money",
    "state",
    "bank_no",
    "agent_id",
    "merchant_id",
    "group_id",
    "term_type",
    "trade_time",
)

MESSAGE_POSITION = ("partition_id", "msg_offset")

MESSAGE_SCHEMA = (
    "msg_offset bigint, partition_id bigint, topic string, msg_key binary, msg_value binary,"
    " broker_time timestamp, time_type int"
)

TABLE_SCHEMAS = {
    "order_messages": MESSAGE_SCHEMA,
    "order_events": (
        "id string, money decimal(18,2), state string, bank_no string, agent_id string,"
        " merchant_id string, group_id string, term_type string, trade_time timestamp,"
        " arrival_time timestamp"
    ),
    "merchant_filter": "id bigint, org_type string, merchant_id string",
    "merchant_filter_edits": (
        "edit_id bigint, edited_at timestamp, edit_kind string, id bigint, org_type string,"
        " merchant_id string"
    ),
    "log_messages": MESSAGE_SCHEMA,
    "log_commits": (
        "consumer_group string, partition_id bigint, next_offset bigint, committed_at timestamp"
    ),
    "log_rules": "rule_id bigint, match_kind string, match_text string",
    "people_csv_lines": "file_id bigint, line_no bigint, landed_at timestamp, line_text string",
    "text_lines": "connection_id bigint, received_at timestamp, line_text string",
    "documents": "doc_id bigint, text string",
    "page_polls": (
        "poll_id bigint, page_id bigint, url string, fetched_at timestamp, http_status int,"
        " html string"
    ),
    "watch_phrases": "phrase_id bigint, phrase string",
}
