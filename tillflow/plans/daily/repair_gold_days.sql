WITH repaired AS (
    SELECT date, orders_count, revenue_usd
    FROM {{audited_days}}
    WHERE status IN ('missing', 'stale')
)
SELECT * FROM repaired
UNION ALL
SELECT date, orders_count, revenue_usd
FROM {{gold_lines}}
WHERE split_part(file_path, '/', 3) NOT IN (SELECT 'daily_key_metrics_' || date FROM repaired)
