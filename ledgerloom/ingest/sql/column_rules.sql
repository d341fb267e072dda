-- The rules of every loadable column, stated apart from the library's own declaration.
WITH declared(table_name, column_name, type, max_length, required, default_text, parent_table) AS (VALUES
    ('departments', 'name', 'text', 100, true, NULL, NULL),
    ('departments', 'created_at', 'timestamp', NULL, true, 'now', NULL),
    ('employees', 'department_id', 'bigint', NULL, true, NULL, 'departments'),
    ('employees', 'first_name', 'text', 100, true, NULL, NULL),
    ('employees', 'last_name', 'text', 100, true, NULL, NULL),
    ('employees', 'email', 'text', 255, true, NULL, NULL),
    ('employees', 'position', 'text', 100, false, NULL, NULL),
    ('employees', 'salary', 'price', NULL, true, '0', NULL),
    ('employees', 'hired_at', 'date', NULL, false, NULL, NULL),
    ('employees', 'is_active', 'boolean', NULL, true, 'true', NULL),
    ('customers', 'code', 'text', 20, true, NULL, NULL),
    ('customers', 'name', 'text', 200, true, NULL, NULL),
    ('customers', 'email', 'text', 255, false, NULL, NULL),
    ('customers', 'phone', 'text', 50, false, NULL, NULL),
    ('customers', 'credit_limit', 'amount', NULL, true, '0', NULL),
    ('customers', 'created_at', 'timestamp', NULL, true, 'now', NULL),
    ('suppliers', 'code', 'text', 20, true, NULL, NULL),
    ('suppliers', 'name', 'text', 200, true, NULL, NULL),
    ('suppliers', 'email', 'text', 255, false, NULL, NULL),
    ('suppliers', 'phone', 'text', 50, false, NULL, NULL),
    ('suppliers', 'created_at', 'timestamp', NULL, true, 'now', NULL),
    ('product_categories', 'name', 'text', 100, true, NULL, NULL),
    ('products', 'category_id', 'bigint', NULL, true, NULL, 'product_categories'),
    ('products', 'sku', 'text', 50, true, NULL, NULL),
    ('products', 'name', 'text', 200, true, NULL, NULL),
    ('products', 'unit_price', 'price', NULL, true, NULL, NULL),
    ('products', 'cost_price', 'price', NULL, true, NULL, NULL),
    ('products', 'reorder_level', 'int', NULL, true, '10', NULL),
    ('products', 'is_active', 'boolean', NULL, true, 'true', NULL),
    ('inventory', 'product_id', 'bigint', NULL, true, NULL, 'products'),
    ('inventory', 'warehouse', 'text', 50, true, 'MAIN', NULL),
    ('inventory', 'quantity', 'int', NULL, true, '0', NULL),
    ('inventory', 'updated_at', 'timestamp', NULL, true, 'now', NULL),
    ('sales_orders', 'order_no', 'text', 30, true, NULL, NULL),
    ('sales_orders', 'customer_id', 'bigint', NULL, true, NULL, 'customers'),
    ('sales_orders', 'status', 'draft|confirmed|shipped|completed|cancelled', NULL, true, 'confirmed', NULL),
    ('sales_orders', 'order_date', 'timestamp', NULL, true, 'now', NULL),
    ('sales_orders', 'currency', 'text', 3, true, 'THB', NULL),
    ('sales_orders', 'total_amount', 'amount', NULL, true, '0', NULL),
    ('sales_order_items', 'order_id', 'bigint', NULL, true, NULL, 'sales_orders'),
    ('sales_order_items', 'product_id', 'bigint', NULL, true, NULL, 'products'),
    ('sales_order_items', 'quantity', 'int', NULL, true, NULL, NULL),
    ('sales_order_items', 'unit_price', 'price', NULL, true, NULL, NULL),
    ('purchase_orders', 'po_no', 'text', 30, true, NULL, NULL),
    ('purchase_orders', 'supplier_id', 'bigint', NULL, true, NULL, 'suppliers'),
    ('purchase_orders', 'status', 'draft|sent|received|cancelled', NULL, true, 'sent', NULL),
    ('purchase_orders', 'order_date', 'timestamp', NULL, true, 'now', NULL),
    ('purchase_orders', 'total_amount', 'amount', NULL, true, '0', NULL),
    ('purchase_order_items', 'po_id', 'bigint', NULL, true, NULL, 'purchase_orders'),
    ('purchase_order_items', 'product_id', 'bigint', NULL, true, NULL, 'products'),
    ('purchase_order_items', 'quantity', 'int', NULL, true, NULL, NULL),
    ('purchase_order_items', 'unit_cost', 'price', NULL, true, NULL, NULL),
    ('invoices', 'invoice_no', 'text', 30, true, NULL, NULL),
    ('invoices', 'order_id', 'bigint', NULL, true, NULL, 'sales_orders'),
    ('invoices', 'issue_date', 'date', NULL, true, NULL, NULL),
    ('invoices', 'due_date', 'date', NULL, true, NULL, NULL),
    ('invoices', 'amount', 'amount', NULL, true, NULL, NULL),
    ('invoices', 'status', 'pending|paid|overdue|cancelled', NULL, true, 'pending', NULL),
    ('payments', 'invoice_id', 'bigint', NULL, true, NULL, 'invoices'),
    ('payments', 'paid_at', 'timestamp', NULL, true, 'now', NULL),
    ('payments', 'amount', 'amount', NULL, true, NULL, NULL),
    ('payments', 'method', 'transfer|credit_card|cash|cheque', NULL, true, 'transfer', NULL),
    ('exchange_rates', 'base_currency', 'text', 3, true, NULL, NULL),
    ('exchange_rates', 'quote_currency', 'text', 3, true, NULL, NULL),
    ('exchange_rates', 'rate', 'rate', NULL, true, NULL, NULL),
    ('exchange_rates', 'fetched_at', 'timestamp', NULL, true, 'now', NULL)
)
SELECT * FROM declared
UNION ALL
SELECT DISTINCT table_name, 'id', 'bigint', NULL, true, NULL, NULL FROM declared
