-- Each day's latest line in gold beside its figures in bronze, and how the two relate.
WITH gold AS (
    SELECT date, orders_count AS gold_orders, revenue_usd AS gold_revenue_usd,
           count(*) OVER (PARTITION BY date) AS line_count
    FROM {{gold_lines}}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY date ORDER BY modified_at DESC, file_path DESC, line_no DESC
    )
),
fresh AS (
    SELECT event_date AS date, count(*) AS orders, sum(amount)::DOUBLE AS revenue_usd
    FROM {{bronze}}
    WHERE event_ts IS NOT NULL
    GROUP BY event_date
),
held AS (
    SELECT date FROM fresh
    WHERE date >= (
        SELECT min(date) FROM fresh
        WHERE 10 * orders >= (SELECT sum(orders * orders) / sum(orders) FROM fresh)
    )
),
days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM gold
    UNION
    SELECT date FROM fresh
)
SELECT date, gold_orders, gold_revenue_usd, coalesce(line_count, 0) AS gold_lines,
       coalesce(orders, 0) AS orders_count, revenue_usd,
       CASE WHEN line_count IS NULL THEN if(date IN (FROM held), 'missing', 'unknown')
            WHEN gold_orders = orders_count
                 AND round(gold_revenue_usd, 2) IS NOT DISTINCT FROM revenue_usd THEN 'current'
            WHEN date NOT IN (FROM held) OR gold_orders > orders THEN 'history'
            ELSE 'stale' END AS status
FROM days
LEFT JOIN gold USING (date)
LEFT JOIN fresh USING (date)
