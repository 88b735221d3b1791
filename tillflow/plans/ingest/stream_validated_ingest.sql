SELECT msg_partition, msg_offset, order_id,
       CASE WHEN doc IS NULL THEN 'unreadable_value'
            WHEN order_id IS NULL THEN 'missing_order_id'
            WHEN event_ts IS NULL THEN 'missing_event_ts'
            WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity'
            WHEN amount = unit_price::DECIMAL(24, 2) * quantity THEN 'accepted'
            ELSE 'bad_total' END AS outcome
FROM {{decoded}}
