SELECT store_id, week_start, row_number() OVER best_first::INTEGER AS place, product_id,
       count(*) AS orders_count, sum(amount)::DOUBLE AS revenue_usd
FROM (SELECT *, date_trunc('week', event_date)::DATE AS week_start FROM {{bronze}})
WHERE COLUMNS(['store_id', 'product_id', 'amount', 'event_ts']) IS NOT NULL
GROUP BY store_id, week_start, product_id
WINDOW best_first AS (PARTITION BY store_id, week_start ORDER BY sum(amount) DESC, product_id)
QUALIFY place <= 3
