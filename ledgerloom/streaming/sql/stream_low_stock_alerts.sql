-- uses: stock_readings
-- leaves out: id, current_qty, created_at
SELECT DISTINCT product_id, warehouse, reorder_level, 'open' AS alert_status
FROM stock_readings
JOIN products p ON p.id = product_id
ANTI JOIN (SELECT * FROM stock_alerts WHERE alert_status = 'open') USING (product_id, warehouse)
WHERE is_active AND quantity <= reorder_level
