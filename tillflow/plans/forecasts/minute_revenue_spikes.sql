WITH RECURSIVE passes AS (
    SELECT date_trunc('minute', event_ts) AS minute_start, (sum(amount) * 100)::HUGEINT AS cents,
           0 AS round_no, false AS is_spike, true AS goes_on
    FROM {{bronze}}
    WHERE event_ts IS NOT NULL AND amount IS NOT NULL
    GROUP BY minute_start
    UNION ALL
    SELECT minute_start, cents, round_no + 1, too_high,
           bool_or(too_high) OVER (PARTITION BY hour(minute_start))
    FROM (
        SELECT *,
               count(*) OVER alike AS n,
               sum(cents) OVER alike AS total,
               n * cents - total AS excess,
               excess > 0
               AND excess * excess > 16 * (n * sum(cents * cents) OVER alike - total * total)
                   AS too_high
        FROM passes
        WHERE goes_on AND NOT is_spike
        WINDOW alike AS (PARTITION BY hour(minute_start))
    )
),
baselines AS (
    SELECT hour(minute_start) AS hour_of_day, avg(cents) / 100 AS baseline_revenue
    FROM passes
    WHERE NOT goes_on
    GROUP BY hour_of_day
)
SELECT minute_start, cents / 100 AS revenue, round_no, baseline_revenue
FROM passes
JOIN baselines ON hour_of_day = hour(minute_start)
WHERE is_spike
