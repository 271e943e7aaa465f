-- Minutes more than half a day back weigh less than 2^-72 and are left out.
WITH minutes AS (
    SELECT
        bank_no, date_trunc('minute', trade_time) AS window_start,
        count(*) AS total, count(*) FILTER (state = '2') AS successes
    FROM order_events
    WHERE trade_time IS NOT NULL AND bank_no IS NOT NULL
    GROUP BY ALL
),
numbered AS (SELECT *, epoch(window_start)::BIGINT // 60 AS number FROM minutes),
rates AS (
    SELECT
        own.bank_no, own.window_start, own.total, own.successes,
        sum(past.successes * pow(0.5, (own.number - past.number) / 10))
            / sum(past.total * pow(0.5, (own.number - past.number) / 10)) AS rate
    FROM numbered own JOIN numbered past
        ON own.bank_no = past.bank_no AND past.number BETWEEN own.number - 720 AND own.number
    GROUP BY ALL
)
SELECT * EXCLUDE (rate), CASE WHEN rate < 1e-6 THEN 0 ELSE rate END AS smoothed_rate FROM rates
