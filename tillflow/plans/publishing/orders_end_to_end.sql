SELECT day::DATE AS date, count(event_ts) AS orders_count, sum(amount)::DOUBLE AS revenue_usd,
       count(DISTINCT minute_start) FILTER (minute_end <= watermark) AS minutes_published,
       (sum(amount) FILTER (minute_end <= watermark))::DOUBLE AS minute_revenue
FROM generate_series(DATE '2025-09-02', DATE '2025-09-04', INTERVAL 1 DAY) calendar(day)
LEFT JOIN {{timed}} ON event_date = day::DATE
GROUP BY day
