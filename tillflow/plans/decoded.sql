-- The topic's messages with their decoded fields, day and exact total. Times are on the UTC clock.
WITH texts AS (SELECT *, try(decode(msg_value)) AS text FROM order_messages),
documents AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS doc
    FROM texts
),
fields AS (
    SELECT msg_partition, msg_offset, broker_ts AT TIME ZONE 'UTC' AS broker_ts,
           msg_key, msg_value, doc,
           doc ->> 'order_id' AS order_id,
           doc ->> 'store_id' AS store_id,
           doc ->> 'product_id' AS product_id,
           CASE WHEN json_type(doc, 'unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(doc ->> 'unit_price' AS DOUBLE) END AS unit_price,
           CASE WHEN json_type(doc, 'quantity') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> 'quantity' AS INTEGER) END AS quantity,
           CASE WHEN json_type(doc, 'total_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(doc ->> 'total_price' AS DOUBLE) END AS total_price,
           doc ->> 'event_time' AS event_time
    FROM documents
),
timed AS (
    SELECT *,
           try_cast(
               CASE WHEN event_time SIMILAR TO '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)'
                    THEN event_time
                    WHEN event_time SIMILAR TO '\d{4}-\d\d-\d\d[T ][\d:.]+'
                    THEN event_time || 'Z' END AS TIMESTAMPTZ
           ) AT TIME ZONE 'UTC' AS event_ts
    FROM fields
)
SELECT *, event_ts::DATE AS event_date, total_price::DECIMAL(18, 2) AS amount FROM timed
