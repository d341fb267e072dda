-- uses: invoice_balances
SELECT i.id AS invoice_id, currency, balance,
    last(rate ORDER BY fetched_at, r.id) FILTER (fetched_at::DATE <= issue_date) AS booked_rate,
    last(rate ORDER BY fetched_at, r.id) AS current_rate,
    round(balance * (current_rate - booked_rate), 2)::DECIMAL(30, 2) AS gain_thb
FROM invoice_balances i
JOIN sales_orders o ON o.id = i.order_id
LEFT JOIN exchange_rates r ON base_currency = currency AND quote_currency = 'THB' AND rate > 0
WHERE i.status IN ('pending', 'overdue') AND balance > 0 AND currency <> 'THB'
GROUP BY i.id, currency, balance
