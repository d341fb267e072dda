-- The id and the natural key of every stored row of a loadable table.
SELECT 'customers' AS table_name, id, code AS natural_key FROM customers
UNION ALL SELECT 'products', id, sku FROM products
UNION ALL SELECT 'inventory', id, product_id || '|' || warehouse FROM inventory
UNION ALL SELECT 'sales_orders', id, order_no FROM sales_orders
UNION ALL SELECT 'sales_order_items', id, NULL FROM sales_order_items
UNION ALL SELECT 'invoices', id, invoice_no FROM invoices
UNION ALL SELECT 'payments', id, NULL FROM payments
UNION ALL SELECT 'exchange_rates', id, NULL FROM exchange_rates
