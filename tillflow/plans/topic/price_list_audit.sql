SELECT store_id, product_id, price AS list_price, count(*) AS checked_orders,
       count(*) FILTER (excess < 0) AS below_list, count(*) FILTER (excess > 0) AS above_list,
       sum(excess * coalesce(quantity, 0))::DOUBLE AS gap_usd
FROM (
    SELECT *, unit_price::DECIMAL(24, 2) - price::DECIMAL(18, 2) AS excess
    FROM {{decoded}}
    JOIN products USING (product_id)
    WHERE unit_price IS NOT NULL
)
GROUP BY store_id, product_id, price
HAVING bool_or(excess <> 0)
