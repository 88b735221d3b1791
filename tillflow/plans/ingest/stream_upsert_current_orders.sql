SELECT order_id, store_id, product_id, unit_price, quantity, total_price, event_time, event_ts,
       origin
FROM (
    SELECT *, 'bronze' AS origin FROM {{bronze}}
    UNION ALL BY NAME
    SELECT *, 'topic' AS origin FROM {{decoded}}
)
WHERE order_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY event_ts DESC NULLS LAST, origin DESC, broker_ts DESC, msg_partition DESC,
             msg_offset DESC, total_price DESC NULLS LAST, quantity DESC NULLS LAST,
             unit_price DESC NULLS LAST, store_id DESC NULLS LAST, product_id DESC NULLS LAST,
             event_time DESC NULLS LAST
)
