WITH days AS (
    SELECT product_id, event_date, unit_price
    FROM {{bronze}}
    WHERE product_id IS NOT NULL AND unit_price IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY product_id, event_date, unit_price
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id, event_date ORDER BY count(*) DESC, unit_price DESC
    )
),
runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY product_id ORDER BY event_date)
           - row_number() OVER (PARTITION BY product_id, unit_price ORDER BY event_date) AS run
    FROM days
)
SELECT product_id, min(event_date) AS valid_from,
       lead(min(event_date)) OVER (PARTITION BY product_id ORDER BY min(event_date)) AS valid_to,
       unit_price, count(*) AS days_seen
FROM runs
GROUP BY product_id, unit_price, run
