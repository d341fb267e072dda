WITH rated AS (
    SELECT o.id AS order_id, currency, total_amount, r.id AS rate_id, if(currency = 'THB', 1, r.rate) AS rate
    FROM sales_orders o
    LEFT JOIN (SELECT * FROM exchange_rates WHERE base_currency <> 'THB' AND quote_currency = 'THB' AND rate > 0) r
        ON base_currency = currency AND fetched_at <= order_date
    QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY fetched_at DESC, r.id DESC) = 1
)
SELECT *, round(total_amount::DECIMAL(20, 2) * rate, 2)::DECIMAL(28, 2) AS amount_thb FROM rated
