SELECT store_id, event_date, count(*) AS orders_count, sum(quantity)::BIGINT AS units,
       sum(amount)::DOUBLE AS revenue_usd, avg(amount) AS mean_order_usd,
       median(total_price) AS median_order_usd
FROM {{bronze}}
WHERE event_ts IS NOT NULL
GROUP BY store_id, event_date
