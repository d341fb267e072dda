SELECT id, base_currency, quote_currency, fetched_at, rate, lag(id) OVER in_pair AS previous_id,
    lag(rate) OVER in_pair AS previous_rate
FROM exchange_rates
WINDOW in_pair AS (PARTITION BY base_currency, quote_currency ORDER BY fetched_at, id)
QUALIFY abs(rate::DECIMAL(28, 6) - previous_rate) > 0.005 * abs(previous_rate::DECIMAL(28, 6)) + 0.0000005
