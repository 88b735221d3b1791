SELECT *
FROM (
    SELECT store_id, event_date, event_ts AS peak_end, count(*) OVER span AS peak_orders,
           (sum(amount) OVER span)::DOUBLE AS peak_revenue
    FROM {{bronze}}
    WHERE store_id IS NOT NULL AND event_ts IS NOT NULL
    WINDOW span AS (
        PARTITION BY store_id ORDER BY epoch_us(event_ts)
        RANGE BETWEEN 15 * 60 * 1000000 - 1 PRECEDING AND CURRENT ROW
    )
)
QUALIFY 1 = row_number() OVER (PARTITION BY store_id, event_date ORDER BY -peak_orders, peak_end)
