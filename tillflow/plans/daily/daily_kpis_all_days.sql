SELECT event_date AS date, count(*) AS orders_count, sum(amount)::DOUBLE AS revenue_usd
FROM {{bronze}}
WHERE event_ts IS NOT NULL
GROUP BY event_date
