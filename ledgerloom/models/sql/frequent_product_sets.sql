-- Each pass extends the frequent sets of the last by a higher product id from the same order.
-- uses: sold_lines
WITH RECURSIVE bought AS (
    SELECT * FROM (SELECT DISTINCT order_id, product_id FROM sold_lines WHERE quantity > 0)
    QUALIFY count(*) OVER (PARTITION BY product_id) >= 20
), found(order_id, product_ids, set_size, highest) AS (
    SELECT order_id, product_id::TEXT, 1, product_id FROM bought
    UNION ALL
    SELECT order_id, product_ids || ',' || product_id, set_size + 1, product_id
    FROM found JOIN bought USING (order_id) WHERE product_id > highest
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= 20
)
SELECT product_ids, set_size, count(*) AS order_count FROM found WHERE set_size > 1 GROUP BY ALL
