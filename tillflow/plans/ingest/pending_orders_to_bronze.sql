SELECT order_id, store_id, product_id, price AS unit_price, quantity,
       (price::DECIMAL(18, 2) * quantity)::DOUBLE AS total_price,
       replace(strftime(ordered_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '')
           AS event_time,
       ordered_at AT TIME ZONE 'UTC' AS event_ts
FROM pending_orders
LEFT JOIN products USING (product_id)
