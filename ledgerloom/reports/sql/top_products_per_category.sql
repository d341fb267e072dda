-- uses: sold_lines
SELECT order_month, category_id,
    (row_number() OVER (PARTITION BY order_month, category_id ORDER BY sum(quantity) DESC, product_id))::INT AS place,
    product_id, sum(quantity)::BIGINT AS units, count(DISTINCT order_id) AS order_count
FROM sold_lines JOIN products p ON p.id = product_id
GROUP BY order_month, category_id, product_id HAVING units > 0 QUALIFY place <= 5
