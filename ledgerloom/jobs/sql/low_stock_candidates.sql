SELECT product_id, warehouse, quantity, reorder_level
FROM inventory JOIN (SELECT id AS product_id, reorder_level FROM products WHERE is_active) USING (product_id)
WHERE quantity <= reorder_level
