-- uses: stock_readings
-- leaves out: id
WITH versions AS (
    SELECT * FROM stock_readings WHERE product_id IN (SELECT id FROM products)
    UNION ALL
    SELECT NULL, product_id, warehouse, quantity, updated_at FROM inventory
)
SELECT product_id, warehouse, quantity, updated_at,
    CASE
        WHEN record_id IS NULL THEN 'kept'
        WHEN bool_or(record_id IS NULL) OVER (PARTITION BY product_id, warehouse) THEN 'updated'
        ELSE 'inserted'
    END AS merge_result
FROM versions
QUALIFY row_number() OVER (PARTITION BY product_id, warehouse ORDER BY updated_at DESC, record_id DESC NULLS LAST) = 1
