SELECT order_id, store_id, product_id, unit_price, quantity, total_price, event_time, event_ts,
       CASE WHEN broker_ts >= TIMESTAMP '2025-09-04' THEN doc ->> 'channel' END AS channel
FROM {{decoded}}
