WITH arrivals AS {{timed}}
SELECT wait_hours, count(event_ts) AS lost_orders,
       coalesce(sum(amount), 0)::DOUBLE AS lost_revenue,
       count(event_ts) / (SELECT nullif(count(*), 0) FROM arrivals) AS lost_share
FROM unnest([0, 1, 3, 6, 12, 24]) waits(wait_hours)
LEFT JOIN arrivals ON broker_ts >= event_date + to_hours(24 + wait_hours)
GROUP BY wait_hours
