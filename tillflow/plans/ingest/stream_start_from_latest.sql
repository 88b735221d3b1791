SELECT event_date, count(*) AS orders_count, sum(amount)::DOUBLE AS revenue_usd
FROM {{decoded}}
WHERE broker_ts >= TIMESTAMP '2025-09-03 00:00:00'
GROUP BY event_date
