SELECT event_date, count(*) AS orders_count, sum(amount)::DOUBLE AS revenue_usd
FROM (
    SELECT event_date, amount FROM {{bronze}}
    UNION ALL
    SELECT event_date, amount FROM {{decoded}}
)
GROUP BY event_date
