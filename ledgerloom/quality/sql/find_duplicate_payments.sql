SELECT id, invoice_id, amount, paid_at, lag(id) OVER alike AS previous_id
FROM payments
WINDOW alike AS (PARTITION BY invoice_id, amount, method ORDER BY paid_at, id)
QUALIFY paid_at <= lag(paid_at) OVER alike + INTERVAL 600 SECONDS
