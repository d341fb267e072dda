SELECT * REPLACE (CASE WHEN marked THEN 'overdue' ELSE status END AS status)
FROM (SELECT *, status = 'pending' AND due_date < DATE '2025-06-30' AS marked FROM invoices)
