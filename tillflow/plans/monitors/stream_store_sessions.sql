WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER in_order + INTERVAL 30 MINUTE AS follows_pause
    FROM {{timed}}
    WINDOW in_order AS (PARTITION BY store_id ORDER BY event_ts)
),
numbered AS (
    SELECT *,
           count(*) FILTER (follows_pause) OVER (PARTITION BY store_id ORDER BY event_ts) AS pauses
    FROM marked
)
SELECT store_id, min(event_ts) AS session_start, max(event_ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS orders_count, sum(amount)::DOUBLE AS revenue
FROM numbered
GROUP BY store_id, pauses
HAVING session_end <= any_value(watermark)
