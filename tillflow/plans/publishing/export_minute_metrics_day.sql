SELECT row_number() OVER (ORDER BY minute_start)::INTEGER AS line_no,
       minute_start, minute_start + INTERVAL 1 MINUTE AS minute_end, sum(amount)::DOUBLE AS revenue
FROM (SELECT *, date_trunc('minute', event_ts) AS minute_start FROM {{bronze}})
WHERE event_date = DATE '2025-09-02'
GROUP BY minute_start
