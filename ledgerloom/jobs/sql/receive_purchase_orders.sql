-- leaves out: id
WITH received AS (
    SELECT product_id, 'MAIN' AS warehouse, sum(quantity)::BIGINT AS units
    FROM booked_purchase_items
    WHERE po_id IN (SELECT id FROM booked_purchase_orders WHERE status = 'received')
        AND product_id IN (SELECT id FROM products)
    GROUP BY product_id
)
SELECT product_id, warehouse, (coalesce(quantity, 0) + coalesce(units, 0))::INT AS quantity,
    CASE WHEN units IS NULL THEN updated_at ELSE TIMESTAMPTZ '2025-06-30 12:00:00+00' END AS updated_at,
    coalesce(units, 0) AS received_units,
    CASE WHEN units IS NULL THEN 'kept' WHEN id IS NULL THEN 'inserted' ELSE 'updated' END AS merge_result
FROM inventory FULL JOIN received USING (product_id, warehouse)
