SELECT store_id, coalesce(today, 0)::DOUBLE AS revenue_so_far,
       CASE WHEN mornings > 0 AND history > 0 THEN mornings / history END AS morning_share,
       revenue_so_far / morning_share AS projected_usd
FROM (
    SELECT store_id,
           sum(amount) FILTER (event_date = DATE '2025-09-02') AS today,
           sum(amount) FILTER (event_date < DATE '2025-09-02' AND hour(event_ts) < 12) AS mornings,
           sum(amount) FILTER (event_date < DATE '2025-09-02') AS history
    FROM {{bronze}}
    WHERE store_id IS NOT NULL AND amount IS NOT NULL AND event_ts < TIMESTAMP '2025-09-02 12:00:00'
    GROUP BY store_id
)
