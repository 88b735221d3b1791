SELECT msg_partition, count(*) AS message_count, count(*) / sum(count(*)) OVER () AS load_share,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (step > 1) AS gap_count,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       count(store_id) FILTER (msg_key IS DISTINCT FROM encode(store_id)) AS miskeyed
FROM (
    SELECT *,
           msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset)
               AS step
    FROM {{decoded}}
)
GROUP BY msg_partition
