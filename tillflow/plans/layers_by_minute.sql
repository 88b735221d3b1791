-- Bronze's rows beside silver's revenue for each minute, after the topic was taken as one backlog.
WITH decoded AS {{decoded}}
SELECT date_trunc('minute', event_ts) AS minute_start,
       minute_start + INTERVAL 1 MINUTE AS minute_end,
       count(*) AS bronze_rows,
       coalesce(minute_end <= any_value(newest) - INTERVAL 5 MINUTE, false) AS in_silver,
       CASE WHEN in_silver THEN sum(amount)::DOUBLE END AS revenue
FROM (SELECT *, max(event_ts) OVER () AS newest FROM decoded)
GROUP BY minute_start
