SELECT order_id, store_id, product_id, unit_price, quantity, total_price, event_time, event_ts,
       msg_partition, msg_offset
FROM {{decoded}}
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY broker_ts, msg_partition, msg_offset) = 1
