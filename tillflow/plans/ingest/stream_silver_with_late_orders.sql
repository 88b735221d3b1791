SELECT minute_start, minute_end, sum(amount)::DOUBLE AS revenue
FROM {{delivered_daily}}
WHERE minute_end <= watermark AND NOT is_late
GROUP BY minute_start, minute_end
