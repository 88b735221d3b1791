WITH stored AS (
    SELECT date, orders_count, revenue_usd
    FROM {{gold_lines}}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY date ORDER BY modified_at DESC, file_path DESC, line_no DESC
    )
),
fresh AS (
    SELECT event_date AS date, count(*) AS orders_count, sum(amount)::DOUBLE AS revenue_usd
    FROM {{bronze}}
    WHERE event_ts IS NOT NULL
    GROUP BY event_date
)
SELECT *, if(date IN (SELECT date FROM stored), 'replaced', 'inserted') AS merge_action FROM fresh
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN fresh USING (date)
