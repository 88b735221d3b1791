SELECT store_id, count(*) AS distinct_orders,
       count(*) FILTER (copies > 1) AS resent_orders,
       count(*) FILTER (versions > 1) AS changed_orders,
       sum(copies - 1)::BIGINT AS surplus_rows,
       max(copies) AS most_copies
FROM (
    SELECT store_id, count(*) AS copies,
           count(DISTINCT (product_id, unit_price, quantity, total_price, event_ts)) AS versions
    FROM bronze_orders
    WHERE order_id IS NOT NULL
    GROUP BY store_id, order_id
)
GROUP BY store_id
