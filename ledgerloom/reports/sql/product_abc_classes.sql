-- uses: sold_lines
WITH valued AS (
    SELECT p.id AS product_id,
        greatest(coalesce(sum(quantity * cost_price::DECIMAL(24, 2)), 0), 0)::DECIMAL(34, 2) AS usage_value
    FROM products p LEFT JOIN sold_lines l ON l.product_id = p.id GROUP BY p.id
)
SELECT *, row_number() OVER ranking AS place, (sum(usage_value) OVER ranking)::DECIMAL(34, 2) AS cumulative_value,
    CASE
        WHEN usage_value = 0 THEN 'C'
        WHEN cumulative_value - usage_value < 0.80 * sum(usage_value) OVER () THEN 'A'
        WHEN cumulative_value - usage_value < 0.95 * sum(usage_value) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM valued WINDOW ranking AS (ORDER BY usage_value DESC, product_id)
