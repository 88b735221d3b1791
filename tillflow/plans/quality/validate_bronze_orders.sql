SELECT order_id, store_id, product_id, unit_price, quantity, total_price, event_time, event_ts,
       reject_reason IS NULL AS is_valid, reject_reason
FROM (
    SELECT *,
           CASE WHEN order_id IS NULL THEN 'missing_order_id'
                WHEN event_ts IS NULL THEN 'missing_event_ts'
                WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity'
                WHEN amount = unit_price::DECIMAL(24, 2) * quantity THEN NULL
                ELSE 'bad_total' END AS reject_reason
    FROM {{bronze}}
)
