SELECT store_id, isodow(local_ts)::INTEGER AS local_weekday, hour(local_ts)::INTEGER AS local_hour,
       count(*) AS orders_count, sum(amount)::DOUBLE AS revenue_usd,
       count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS order_share
FROM {{local_orders}}
WHERE is_listed
GROUP BY store_id, local_weekday, local_hour
