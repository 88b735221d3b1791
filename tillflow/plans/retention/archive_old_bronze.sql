WITH received AS (
    SELECT event_date, amount, 1 AS since_run FROM {{bronze}}
    UNION ALL
    SELECT event_date, amount, if(broker_ts < TIMESTAMP '2025-09-03', 1, 2) FROM {{decoded}}
), runs (run_no, cutoff) AS (
    VALUES (1, DATE '2025-09-01'), (2, DATE '2025-09-02')
)
SELECT run_no, if(event_date < cutoff, 'archive', 'bronze') AS place, event_date,
       count(*) AS row_count, sum(amount)::DOUBLE AS revenue_usd
FROM received JOIN runs ON since_run <= run_no
GROUP BY ALL
