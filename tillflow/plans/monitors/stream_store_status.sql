WITH decoded AS {{decoded}},
last_messages AS (
    SELECT *, count(*) OVER (PARTITION BY store_id) AS messages
    FROM decoded
    QUALIFY 1 = row_number() OVER (
        PARTITION BY store_id ORDER BY broker_ts DESC, msg_partition DESC, msg_offset DESC
    )
)
SELECT store_id, coalesce(messages, 0) AS message_count, broker_ts AS last_seen,
       order_id AS last_order_id, event_ts AS last_event_ts,
       broker_ts IS NULL OR broker_ts < (SELECT max(broker_ts) FROM decoded) - INTERVAL 30 MINUTE
           AS is_silent
FROM stores
LEFT JOIN last_messages USING (store_id)
