WITH periods AS (
    SELECT period_kind, date_trunc(period_kind, event_date)::DATE AS period_start,
           count(DISTINCT event_date) AS active_days, count(*) AS orders_count,
           sum(amount) AS amount
    FROM (SELECT *, unnest(['week', 'month']) AS period_kind FROM {{bronze}})
    WHERE event_ts IS NOT NULL
    GROUP BY period_kind, period_start
)
SELECT own.* EXCLUDE (amount), own.amount::DOUBLE AS revenue_usd,
       CASE WHEN before.amount > 0 THEN (own.amount - before.amount) / before.amount END
           AS revenue_growth
FROM periods own
LEFT JOIN periods before
    ON before.period_kind = own.period_kind
    AND before.period_start = date_trunc(own.period_kind, own.period_start - 1)
