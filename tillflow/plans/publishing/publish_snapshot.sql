WITH bronze AS {{bronze}},
gold AS {{gold_lines}},
minutes AS (
    SELECT event_date, sum(amount) AS amount
    FROM bronze
    WHERE event_ts IS NOT NULL
    GROUP BY event_date, date_trunc('minute', event_ts)
)
SELECT 'orders' AS output_name, count(*) AS row_count, sum(amount)::DOUBLE AS revenue,
       min(event_date) AS first_day, max(event_date) AS last_day
FROM bronze
UNION ALL
SELECT 'minute_metrics', count(*), sum(amount)::DOUBLE, min(event_date), max(event_date)
FROM minutes
UNION ALL
SELECT 'minute_metrics_csv', count(*), sum(amount)::DOUBLE, min(event_date), max(event_date)
FROM minutes
WHERE event_date = DATE '2025-09-02'
UNION ALL
SELECT unnest(['daily_kpis', 'daily_kpis_csv']), count(*), sum(revenue_usd), min(date), max(date)
FROM gold
