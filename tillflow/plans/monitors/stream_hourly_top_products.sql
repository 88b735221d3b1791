SELECT hour_start, row_number() OVER best_first::INTEGER AS place, product_id,
       sum(quantity)::BIGINT AS units
FROM {{timed}}
WHERE hour_start + INTERVAL 1 HOUR <= watermark AND product_id IS NOT NULL AND quantity IS NOT NULL
GROUP BY hour_start, product_id
WINDOW best_first AS (PARTITION BY hour_start ORDER BY sum(quantity) DESC, product_id)
QUALIFY place <= 3
