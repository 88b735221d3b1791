WITH arrivals AS (
    SELECT minute_end, amount, max(event_ts) OVER earlier_batches AS newest
    FROM {{timed}}
    WINDOW earlier_batches AS (
        ORDER BY date_trunc('minute', broker_ts)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    )
)
SELECT allowance_minutes, count(minute_end) AS lost_orders,
       coalesce(sum(amount), 0)::DOUBLE AS lost_revenue,
       count(minute_end) / (SELECT nullif(count(*), 0) FROM arrivals) AS lost_share
FROM unnest([1, 5, 15, 60, 360, 1440]) allowances(allowance_minutes)
LEFT JOIN arrivals ON epoch_us(newest) - epoch_us(minute_end) >= allowance_minutes * 60e6
GROUP BY allowance_minutes
