WITH decoded AS {{decoded}},
fields AS (
    SELECT DISTINCT msg_partition, msg_offset, broker_ts, field.key AS field_name,
           CASE field.type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'fractional'
                           WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                           ELSE lower(field.type) END AS value_kind
    FROM decoded, LATERAL json_each(doc) field
    UNION ALL
    SELECT msg_partition, msg_offset, broker_ts, NULL, 'unreadable' FROM decoded WHERE doc IS NULL
)
SELECT field_name, value_kind, count(*) AS message_count,
       min(broker_ts) AS first_seen, max(broker_ts) AS last_seen,
       coalesce(field_name, '') IN (
           'order_id', 'store_id', 'product_id', 'unit_price', 'quantity', 'total_price',
           'event_time'
       ) AS in_schema
FROM fields
GROUP BY field_name, value_kind
