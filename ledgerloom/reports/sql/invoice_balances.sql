-- Every invoice with what has been paid on it.
SELECT i.*, count(p.id) AS payment_count, coalesce(sum(p.amount), 0)::DECIMAL(24, 2) AS paid_total,
    max(p.paid_at) AS last_paid_at, (any_value(i.amount) - coalesce(sum(p.amount), 0))::DECIMAL(24, 2) AS balance
FROM invoices i LEFT JOIN payments p ON p.invoice_id = i.id GROUP BY ALL
