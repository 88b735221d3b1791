SELECT day::DATE::VARCHAR AS date, count(event_ts) AS orders_count,
       sum(amount)::DOUBLE AS revenue_usd
FROM generate_series(DATE '2025-08-01', DATE '2025-09-03', INTERVAL 1 DAY) calendar(day)
LEFT JOIN {{bronze}} ON event_date = day::DATE
GROUP BY day
