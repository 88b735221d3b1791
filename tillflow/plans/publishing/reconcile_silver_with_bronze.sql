SELECT minute_start, sum(amount)::DOUBLE AS bronze_revenue,
       (sum(amount) FILTER (minute_end <= watermark AND NOT is_late))::DOUBLE AS silver_revenue,
       CASE WHEN bool_or(minute_end > watermark) THEN 'open'
            WHEN bool_and(is_late) THEN 'missed'
            WHEN sum(amount) FILTER (is_late) <> 0 THEN 'differs'
            ELSE 'equal' END AS status
FROM {{delivered_daily}}
GROUP BY minute_start
