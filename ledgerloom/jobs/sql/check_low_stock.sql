-- uses: low_stock_candidates
-- leaves out: id
SELECT product_id, warehouse, quantity AS current_qty, reorder_level, 'open' AS alert_status,
    TIMESTAMPTZ '2025-06-30 12:00:00+00' AS created_at
FROM low_stock_candidates
ANTI JOIN (SELECT * FROM stock_alerts WHERE alert_status = 'open') USING (product_id, warehouse)
