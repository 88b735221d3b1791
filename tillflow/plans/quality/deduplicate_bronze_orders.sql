SELECT order_id, store_id, product_id, unit_price, quantity, total_price, event_time, event_ts,
       if(order_id IS NULL, 1, count(*) OVER (PARTITION BY order_id)) AS copies
FROM {{bronze}}
QUALIFY order_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY event_ts DESC NULLS LAST, total_price DESC NULLS LAST, quantity DESC NULLS LAST,
             unit_price DESC NULLS LAST, store_id DESC NULLS LAST, product_id DESC NULLS LAST,
             event_time DESC NULLS LAST
)
