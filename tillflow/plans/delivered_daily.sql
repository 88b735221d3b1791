-- Timed messages delivered day by day, with the watermark that the earlier days had left.
SELECT *, coalesce(minute_end <= late_limit, false) AS is_late
FROM (
    SELECT *,
           date_trunc('millisecond', max(event_ts) OVER earlier) - INTERVAL 5 MINUTE AS late_limit
    FROM {{timed}}
    WINDOW earlier AS (
        ORDER BY broker_ts::DATE RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
