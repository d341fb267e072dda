-- uses: invoice_balances
WITH amounts AS (
    SELECT customer_id, greatest(balance, 0) AS owed, 0 AS ordered
    FROM invoice_balances i JOIN sales_orders o ON o.id = i.order_id WHERE i.status IN ('pending', 'overdue')
    UNION ALL
    SELECT customer_id, 0, total_amount FROM sales_orders
    WHERE status IN ('confirmed', 'shipped', 'completed')
        AND id NOT IN (SELECT order_id FROM invoices WHERE status <> 'cancelled')
)
SELECT c.id AS customer_id, credit_limit, coalesce(sum(owed), 0)::DECIMAL(24, 2) AS receivable,
    coalesce(sum(ordered), 0)::DECIMAL(24, 2) AS unbilled, (receivable + unbilled)::DECIMAL(24, 2) AS exposure,
    exposure > credit_limit AS over_limit
FROM customers c LEFT JOIN amounts ON amounts.customer_id = c.id GROUP BY c.id, credit_limit
