SELECT row_number() OVER earliest_first::INTEGER AS row_no, date, orders_count, revenue_usd
FROM {{gold_lines}}
WINDOW earliest_first AS (ORDER BY date, orders_count NULLS FIRST, revenue_usd NULLS FIRST)
QUALIFY row_no <= 10
