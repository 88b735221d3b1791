SELECT product_id, event_date, count(*) AS orders_count, count(DISTINCT store_id) AS stores_selling,
       sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE AS revenue_usd,
       sum(amount) / nullif(sum(sum(amount)) OVER (PARTITION BY event_date), 0) AS revenue_share
FROM {{bronze}}
WHERE event_ts IS NOT NULL
GROUP BY product_id, event_date
