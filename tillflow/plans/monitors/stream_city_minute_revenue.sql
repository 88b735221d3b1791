SELECT city, minute_start, minute_end, count(*) AS orders_count, sum(amount)::DOUBLE AS revenue
FROM {{timed}}
LEFT JOIN stores USING (store_id)
WHERE minute_end <= watermark
GROUP BY city, minute_start, minute_end
