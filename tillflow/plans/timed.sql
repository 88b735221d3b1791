-- Decoded messages that have a time, with their minute and hour and the stream's final watermark.
SELECT *,
       date_trunc('minute', event_ts) AS minute_start,
       date_trunc('minute', event_ts) + INTERVAL 1 MINUTE AS minute_end,
       date_trunc('hour', event_ts) AS hour_start,
       date_trunc('millisecond', max(event_ts) OVER ()) - INTERVAL 5 MINUTE AS watermark
FROM {{decoded}}
WHERE event_ts IS NOT NULL
