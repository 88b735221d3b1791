SELECT store_id, event_date, revenue_usd,
       lag(smoothed_usd) OVER (PARTITION BY store_id ORDER BY event_date) AS expected_usd,
       smoothed_usd
FROM (
    SELECT *, list_reduce(history, lambda level, next: 0.3 * next + 0.7 * level) AS smoothed_usd
    FROM (
        SELECT store_id, event_date, sum(amount)::DOUBLE AS revenue_usd,
               list(sum(amount)::DOUBLE) OVER (PARTITION BY store_id ORDER BY event_date) AS history
        FROM {{bronze}}
        WHERE store_id IS NOT NULL AND event_ts IS NOT NULL AND amount IS NOT NULL
        GROUP BY store_id, event_date
    )
)
