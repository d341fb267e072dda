-- uses: invoice_balances
SELECT customer_id, currency,
    ['current', '1-30', '31-60', '61-90', 'over_90'][
        1 + least(greatest(ceil((DATE '2025-06-30' - due_date) / 30), 0), 4)::INT
    ] AS bucket,
    count(*) AS invoice_count, sum(balance)::DECIMAL(24, 2) AS balance, min(due_date) AS oldest_due_date
FROM invoice_balances i JOIN sales_orders o ON o.id = i.order_id
WHERE i.status IN ('pending', 'overdue') AND i.balance > 0 GROUP BY ALL
