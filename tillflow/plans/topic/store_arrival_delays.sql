SELECT store_id, count(*) AS message_count, count(*) FILTER (delay < 0) AS early_count,
       count(*) FILTER (delay > 300) AS late_count,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50_seconds,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_seconds,
       max(delay) AS max_seconds
FROM (SELECT store_id, (epoch_us(broker_ts) - epoch_us(event_ts)) / 1e6 AS delay FROM {{timed}})
GROUP BY store_id
