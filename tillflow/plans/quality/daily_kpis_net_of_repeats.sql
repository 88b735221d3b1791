SELECT event_date, count(*) AS orders_count, sum(amount)::DOUBLE AS revenue_usd,
       count(*) FILTER (is_kept) AS net_orders,
       (sum(amount) FILTER (is_kept))::DOUBLE AS net_revenue_usd
FROM (
    SELECT *, order_id IS NULL OR row_number() OVER latest_first = 1 AS is_kept
    FROM {{bronze}}
    WHERE event_ts IS NOT NULL
    WINDOW latest_first AS (PARTITION BY order_id ORDER BY event_ts DESC, amount DESC NULLS LAST)
)
GROUP BY event_date
