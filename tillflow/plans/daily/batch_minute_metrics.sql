SELECT date_trunc('minute', event_ts) AS minute_start,
       minute_start + INTERVAL 1 MINUTE AS minute_end,
       sum(amount)::DOUBLE AS revenue
FROM {{bronze}}
WHERE event_ts IS NOT NULL
GROUP BY minute_start
