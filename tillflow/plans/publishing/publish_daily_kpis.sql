SELECT date, orders_count, revenue_usd FROM {{gold_lines}}
