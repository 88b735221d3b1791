SELECT hour_start, count(*) AS active_minutes, sum(messages)::BIGINT AS orders_count,
       sum(amount)::DOUBLE AS revenue, max(amount)::DOUBLE AS peak_revenue,
       first(minute_start ORDER BY amount DESC, minute_start) FILTER (amount IS NOT NULL)
           AS peak_minute
FROM (
    SELECT hour_start, minute_start, count(*) AS messages, sum(amount) AS amount
    FROM {{timed}}
    WHERE hour_start + INTERVAL 1 HOUR <= watermark
    GROUP BY hour_start, minute_start
)
GROUP BY hour_start
