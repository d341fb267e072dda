SELECT a.*, p.sku, stock.quantity AS quantity_now
FROM stock_alerts a
LEFT JOIN inventory stock USING (product_id, warehouse)
LEFT JOIN products p ON p.id = a.product_id
