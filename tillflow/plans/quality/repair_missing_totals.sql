SELECT order_id, product_id, quantity, event_ts,
       (coalesce(unit_price, price)::DECIMAL(18, 2) * quantity)::DOUBLE AS repaired_total,
       CASE WHEN repaired_total IS NULL THEN 'none'
            WHEN unit_price IS NULL THEN 'list_price'
            ELSE 'own_price' END AS basis
FROM {{bronze}}
LEFT JOIN products USING (product_id)
WHERE total_price IS NULL
