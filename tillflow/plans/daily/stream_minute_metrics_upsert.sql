WITH orders AS (
    SELECT event_ts, amount FROM {{bronze}} UNION ALL SELECT event_ts, amount FROM {{decoded}}
)
SELECT date_trunc('minute', event_ts) AS minute_start,
       date_trunc('minute', event_ts) + INTERVAL 1 MINUTE AS minute_end,
       sum(amount)::DOUBLE AS revenue
FROM orders
WHERE event_ts IS NOT NULL
GROUP BY minute_start, minute_end
