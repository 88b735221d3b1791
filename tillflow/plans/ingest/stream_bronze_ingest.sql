SELECT order_id, store_id, product_id, unit_price, quantity, total_price, event_time, event_ts
FROM {{decoded}}
