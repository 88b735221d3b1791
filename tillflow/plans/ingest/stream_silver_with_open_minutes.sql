SELECT minute_start, minute_end, sum(amount)::DOUBLE AS revenue,
       minute_end <= watermark AS is_closed
FROM {{timed}}
GROUP BY minute_start, minute_end, watermark
