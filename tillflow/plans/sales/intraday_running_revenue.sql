WITH bronze AS {{bronze}},
calendar AS (
    SELECT unnest(range(event_date, event_date + 1, INTERVAL 1 MINUTE)) AS minute_start
    FROM (SELECT DISTINCT event_date FROM bronze WHERE event_date IS NOT NULL)
),
minutes AS (
    SELECT minute_start, count(event_ts) AS orders_count, coalesce(sum(amount), 0) AS amount
    FROM calendar
    LEFT JOIN bronze ON date_trunc('minute', event_ts) = minute_start
    GROUP BY minute_start
)
SELECT minute_start, orders_count, amount::DOUBLE AS revenue,
       (sum(orders_count) OVER so_far)::BIGINT AS running_orders,
       (sum(amount) OVER so_far)::DOUBLE AS running_revenue
FROM minutes
WINDOW so_far AS (PARTITION BY minute_start::DATE ORDER BY minute_start)
