WITH order_messages AS (
    SELECT * FROM main.order_messages UNION ALL BY NAME SELECT * FROM fast_clock_messages
),
plausible AS (
    SELECT minute_start, minute_end, amount,
           max(event_ts) OVER earlier - INTERVAL 5 MINUTE AS late_limit,
           max(event_ts) OVER () - INTERVAL 5 MINUTE AS last_limit
    FROM {{timed}}
    WHERE event_ts <= broker_ts + INTERVAL 1 MINUTE
    WINDOW earlier AS (
        ORDER BY broker_ts::DATE RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT minute_start, minute_end, sum(amount)::DOUBLE AS revenue
FROM plausible
WHERE minute_end <= last_limit AND coalesce(minute_end > late_limit, true)
GROUP BY minute_start, minute_end
