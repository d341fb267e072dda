-- uses: sold_lines
WITH queue AS (
    SELECT *, sum(quantity) OVER (PARTITION BY product_id ORDER BY order_date, order_id, id) AS asked_so_far,
        (SELECT greatest(coalesce(sum(s.quantity), 0), 0) FROM inventory s WHERE s.product_id = l.product_id) AS stock
    FROM sold_lines l WHERE status = 'confirmed' AND quantity > 0
)
SELECT id AS item_id, order_id, product_id, quantity,
    (least(stock, asked_so_far) - least(stock, asked_so_far - quantity))::INT AS allocated,
    quantity - allocated AS backordered
FROM queue
