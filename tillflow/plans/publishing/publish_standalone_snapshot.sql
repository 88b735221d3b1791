WITH received AS (
    SELECT event_ts, event_date, amount FROM {{bronze}}
    UNION ALL
    SELECT event_ts, event_date, amount FROM {{decoded}}
)
SELECT 'orders' AS table_name, event_date AS day, count(*) AS row_count,
       sum(amount)::DOUBLE AS revenue
FROM received
GROUP BY event_date
UNION ALL
SELECT 'minute_metrics', event_date, count(DISTINCT date_trunc('minute', event_ts)),
       sum(amount)::DOUBLE
FROM received
WHERE event_ts IS NOT NULL
GROUP BY event_date
UNION ALL
SELECT 'daily_kpis', date, count(*), sum(revenue_usd) FROM {{gold_lines}} GROUP BY date
