-- uses: stored_keys
WITH children(table_name, column_name, id, missing_id, parent_table) AS (
    SELECT 'inventory', 'product_id', id, product_id, 'products' FROM inventory
    UNION ALL SELECT 'stock_alerts', 'product_id', id, product_id, 'products' FROM stock_alerts
    UNION ALL SELECT 'sales_order_items', 'product_id', id, product_id, 'products' FROM sales_order_items
    UNION ALL SELECT 'sales_order_items', 'order_id', id, order_id, 'sales_orders' FROM sales_order_items
    UNION ALL SELECT 'invoices', 'order_id', id, order_id, 'sales_orders' FROM invoices
    UNION ALL SELECT 'sales_orders', 'customer_id', id, customer_id, 'customers' FROM sales_orders
    UNION ALL SELECT 'payments', 'invoice_id', id, invoice_id, 'invoices' FROM payments
)
SELECT c.* EXCLUDE (parent_table)
FROM children c ANTI JOIN stored_keys s ON s.table_name = c.parent_table AND s.id = c.missing_id
