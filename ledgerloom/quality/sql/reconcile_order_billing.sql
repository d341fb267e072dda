WITH billing AS (
    SELECT o.id AS order_id, o.status, total_amount, count(i.id) AS invoice_count,
        coalesce(sum(i.amount), 0)::DECIMAL(24, 2) AS billed, bool_or(i.issue_date < o.order_date::DATE) AS predated
    FROM sales_orders o LEFT JOIN invoices i ON i.order_id = o.id AND i.status <> 'cancelled'
    GROUP BY ALL
)
SELECT order_id, finding, total_amount, invoice_count, billed
FROM (
    SELECT *, 'unbilled' AS finding FROM billing WHERE status IN ('shipped', 'completed') AND invoice_count = 0
    UNION ALL SELECT *, 'billed_cancelled' FROM billing WHERE status = 'cancelled' AND invoice_count > 0
    UNION ALL SELECT *, 'amount_differs' FROM billing WHERE invoice_count > 0 AND billed <> total_amount
    UNION ALL SELECT *, 'predated' FROM billing WHERE predated
)
