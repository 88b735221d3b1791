WITH days AS (
    SELECT store_id, event_date, sum(amount) AS amount
    FROM {{bronze}}
    WHERE event_ts IS NOT NULL
    GROUP BY store_id, event_date
)
SELECT own.store_id, own.event_date, own.amount::DOUBLE AS revenue_usd,
       (sum(past.amount) FILTER (past.event_date > own.event_date - 7))::DOUBLE AS revenue_7d,
       (sum(past.amount) FILTER (past.event_date >= date_trunc('month', own.event_date)))::DOUBLE
           AS month_to_date,
       (sum(past.amount) FILTER (past.event_date = own.event_date - 7))::DOUBLE AS revenue_week_ago,
       CASE WHEN revenue_week_ago > 0 THEN (revenue_usd - revenue_week_ago) / revenue_week_ago END
           AS week_growth
FROM days own
JOIN days past ON past.store_id IS NOT DISTINCT FROM own.store_id
WHERE past.event_date <= own.event_date
GROUP BY own.store_id, own.event_date, own.amount
