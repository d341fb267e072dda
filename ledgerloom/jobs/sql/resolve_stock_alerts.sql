SELECT * REPLACE (CASE WHEN resolved_now THEN 'resolved' ELSE alert_status END AS alert_status)
FROM (
    SELECT a.*, coalesce(a.alert_status = 'open' AND stock.quantity > p.reorder_level, false) AS resolved_now
    FROM stock_alerts a
    LEFT JOIN inventory stock USING (product_id, warehouse)
    LEFT JOIN products p ON p.id = a.product_id
)
