SELECT city, local_ts::DATE AS local_date,
       count(*) AS orders_count, sum(amount)::DOUBLE AS revenue_usd,
       count(*) FILTER (local_ts::DATE <> event_date) AS shifted_orders
FROM {{local_orders}}
GROUP BY city, local_date
