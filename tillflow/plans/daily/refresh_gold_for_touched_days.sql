SELECT event_date::VARCHAR AS date, count(*) AS orders_count, sum(amount)::DOUBLE AS revenue_usd,
       count(*) FILTER (is_added) AS added_orders
FROM (
    SELECT event_date, amount, false AS is_added FROM {{bronze}}
    UNION ALL
    SELECT event_date, amount, true FROM {{decoded}}
)
WHERE event_date IS NOT NULL
GROUP BY event_date
HAVING added_orders > 0
