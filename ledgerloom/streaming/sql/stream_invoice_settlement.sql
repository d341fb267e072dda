-- uses: invoice_balances
SELECT id AS invoice_id, amount, payment_count, paid_total, last_paid_at, balance FROM invoice_balances
