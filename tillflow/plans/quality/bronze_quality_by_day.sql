SELECT event_date, count(*) AS row_count,
       count(*) - count(order_id) AS null_order_id,
       count(*) - count(store_id) AS null_store_id,
       count(*) - count(product_id) AS null_product_id,
       count(*) - count(unit_price) AS null_unit_price,
       count(*) - count(quantity) AS null_quantity,
       count(*) - count(total_price) AS null_total_price,
       count(*) FILTER (
           coalesce(order_id, store_id, product_id, event_time) IS NULL
           AND coalesce(unit_price, quantity, total_price) IS NULL
           AND event_ts IS NULL
       ) AS empty_rows,
       count(*) FILTER (quantity < 1) AS low_quantity,
       count(*) FILTER (amount <> unit_price::DECIMAL(24, 2) * quantity) AS wrong_total
FROM {{bronze}}
GROUP BY event_date
