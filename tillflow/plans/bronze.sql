-- Bronze with times on the UTC clock, each row's day, and its total as an exact decimal.
SELECT * REPLACE (event_ts AT TIME ZONE 'UTC' AS event_ts),
       (event_ts AT TIME ZONE 'UTC')::DATE AS event_date,
       total_price::DECIMAL(18, 2) AS amount
FROM bronze_orders
