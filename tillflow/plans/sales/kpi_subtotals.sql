SELECT ['day_store_product', 'day_store', 'day_product', 'day', 'store_product', 'store', 'product',
        'total'][grouping(event_date, store_id, product_id) + 1] AS grouped_by,
       event_date, store_id, product_id,
       count(*) AS orders_count, sum(amount)::DOUBLE AS revenue_usd
FROM {{bronze}}
GROUP BY CUBE (event_date, store_id, product_id)
HAVING count(*) > 0
