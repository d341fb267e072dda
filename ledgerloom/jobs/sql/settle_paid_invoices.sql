SELECT id, amount, previous_status,
    CASE WHEN previous_status IN ('pending', 'overdue') AND paid_total >= amount THEN 'paid' ELSE previous_status END
        AS status,
    paid_total
FROM (
    SELECT i.id, i.amount, i.status AS previous_status, coalesce(sum(p.amount), 0)::DECIMAL(24, 2) AS paid_total
    FROM invoices i LEFT JOIN payments p ON p.invoice_id = i.id AND p.paid_at <= TIMESTAMPTZ '2025-06-30 12:00:00+00'
    GROUP BY ALL
)
