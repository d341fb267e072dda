-- uses: sold_lines
SELECT
    CASE
        WHEN category_id IS NULL THEN if(order_month IS NULL, 'total', 'month')
        ELSE if(order_month IS NULL, 'category', 'category_month')
    END AS grain,
    category_id, order_month, sum(quantity)::BIGINT AS units,
    sum(quantity * l.unit_price::DECIMAL(24, 2))::DECIMAL(34, 2) AS revenue,
    sum(quantity * (l.unit_price::DECIMAL(24, 2) - cost_price))::DECIMAL(34, 2) AS margin
FROM sold_lines l JOIN products p ON p.id = product_id
WHERE currency = 'THB' GROUP BY CUBE (category_id, order_month) HAVING count(*) > 0
