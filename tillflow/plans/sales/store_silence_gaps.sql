SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM (
    SELECT store_id, lag(event_ts) OVER (PARTITION BY store_id ORDER BY event_ts) AS gap_start,
           event_ts AS gap_end
    FROM {{bronze}}
    WHERE store_id IS NOT NULL AND event_ts IS NOT NULL
)
WHERE gap_end > gap_start + INTERVAL 24 HOUR
