SELECT '2025-09-02' AS date, count(*) AS orders_count, sum(amount)::DOUBLE AS revenue_usd
FROM {{bronze}}
WHERE event_date = DATE '2025-09-02'
