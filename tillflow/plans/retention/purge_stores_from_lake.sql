WITH marked AS (
    SELECT *, coalesce(store_id NOT IN ('store_oskavel_02', 'store_popup_01'), true) AS stays
    FROM {{bronze}}
), days AS (
    SELECT event_date,
           count(*) FILTER (NOT stays) AS removed_rows,
           count(*) FILTER (stays) AS order_rows,
           count(DISTINCT date_trunc('minute', event_ts)) FILTER (stays) AS minute_rows,
           (sum(amount) FILTER (stays AND event_ts IS NOT NULL))::DOUBLE AS revenue
    FROM marked
    GROUP BY event_date
)
SELECT event_date, removed_rows, order_rows,
       if(event_date IS NULL, NULL, order_rows) AS gold_count, revenue AS gold_revenue,
       minute_rows, revenue AS minute_revenue
FROM days
