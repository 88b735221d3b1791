SELECT store_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       count(*) AS orders_count, sum(amount)::DOUBLE AS revenue
FROM (
    SELECT *,
           time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM {{timed}}
)
WHERE window_end <= watermark
GROUP BY store_id, window_start
