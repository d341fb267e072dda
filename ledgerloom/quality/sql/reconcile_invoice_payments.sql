WITH paid AS (
    SELECT coalesce(i.id, p.invoice_id) AS invoice_id, status, i.amount, count(p.id) AS payment_count,
        coalesce(sum(p.amount), 0)::DECIMAL(24, 2) AS paid_total
    FROM invoices i FULL JOIN payments p ON p.invoice_id = i.id GROUP BY ALL
)
SELECT invoice_id,
    CASE
        WHEN amount IS NULL THEN 'no_invoice'
        WHEN status = 'cancelled' AND paid_total <> 0 THEN 'paid_cancelled'
        WHEN status <> 'cancelled' AND payment_count > 0 AND paid_total > amount THEN 'overpaid'
        WHEN status = 'paid' AND paid_total < amount THEN 'short'
        WHEN status IN ('pending', 'overdue') AND paid_total = amount THEN 'unmarked'
    END AS finding,
    status, amount, payment_count, paid_total
FROM paid WHERE finding IS NOT NULL
