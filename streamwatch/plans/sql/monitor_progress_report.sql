WITH messages AS (
    SELECT date_trunc('hour', broker_time) AS read_in, trade_time, bank_no, term_type, state,
           date_trunc('minute', trade_time) + INTERVAL 1 MINUTE AS window_end
    FROM {{decoded_orders}}
),
marks AS (
    SELECT read_in AS batch_start,
           max(max(trade_time)) OVER (ORDER BY read_in) - INTERVAL 30 SECOND AS mark
    FROM messages
    GROUP BY read_in
),
closings AS (
    SELECT window_end, coalesce(min(batch_start), 'infinity') AS closed_in
    FROM (SELECT DISTINCT window_end FROM messages) LEFT JOIN marks ON window_end <= mark
    GROUP BY window_end
),
fates AS (
    SELECT batch_start, mark, (window_end, bank_no, term_type, state) AS counted_in,
           read_in = batch_start AS is_read,
           is_read AND trade_time IS NULL AS is_skipped,
           is_read AND closed_in < batch_start AS is_dropped,
           closed_in = batch_start AS is_emitted,
           closed_in > batch_start AS is_open
    FROM messages LEFT JOIN closings USING (window_end) JOIN marks ON read_in <= batch_start
)
SELECT batch_start,
       count(*) FILTER (is_read) AS messages,
       count(*) FILTER (is_skipped) AS skipped,
       count(*) FILTER (is_dropped) AS dropped,
       mark,
       count(DISTINCT counted_in) FILTER (is_emitted) AS emitted_groups,
       count(*) FILTER (is_emitted) AS emitted_events,
       count(DISTINCT counted_in) FILTER (is_open) AS open_groups,
       count(*) FILTER (is_open) AS open_events
FROM fates
GROUP BY batch_start, mark
