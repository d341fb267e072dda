SELECT id, invoice_no, order_id, issue_date, due_date, amount, status FROM invoices WHERE status = 'overdue'
