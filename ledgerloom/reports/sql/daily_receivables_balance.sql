WITH live AS (
    SELECT * FROM invoices WHERE status <> 'cancelled'
), flows AS (
    SELECT issue_date AS effective_on, due_date, amount AS bill, 0 AS receipt FROM live
    UNION ALL
    SELECT greatest(paid_at::DATE, issue_date), due_date, 0, p.amount FROM payments p JOIN live ON live.id = invoice_id
), calendar AS (
    SELECT unnest(generate_series(min(issue_date), DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS balance_date FROM live
)
SELECT balance_date, sum(if(effective_on = balance_date, bill, 0))::DECIMAL(24, 2) AS billed,
    sum(if(effective_on = balance_date, receipt, 0))::DECIMAL(24, 2) AS collected,
    sum(bill - receipt)::DECIMAL(24, 2) AS balance,
    sum(if(due_date < balance_date, bill - receipt, 0))::DECIMAL(24, 2) AS past_due_balance
FROM calendar JOIN flows ON effective_on <= balance_date GROUP BY balance_date
