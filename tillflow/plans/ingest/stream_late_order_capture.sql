SELECT msg_partition, msg_offset, order_id, store_id, total_price, event_ts, late_limit
FROM {{delivered_daily}}
WHERE is_late
