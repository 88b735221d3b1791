WITH used AS (
    SELECT unnest(['store', 'product']) AS id_kind, unnest([store_id, product_id]) AS id_value,
           amount
    FROM {{bronze}}
),
listed AS (
    SELECT 'store' AS id_kind, store_id AS id_value FROM stores
    UNION ALL
    SELECT 'product', product_id FROM products
)
SELECT id_kind, id_value, if(id_value IS NULL, 'missing', 'unlisted') AS finding,
       count(*) AS orders_count, sum(amount)::DOUBLE AS revenue_usd
FROM used ANTI JOIN listed USING (id_kind, id_value)
GROUP BY id_kind, id_value
UNION ALL
SELECT id_kind, id_value, 'unused', 0, NULL FROM listed ANTI JOIN used USING (id_kind, id_value)
