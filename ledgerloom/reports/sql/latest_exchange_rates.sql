SELECT * FROM exchange_rates
QUALIFY row_number() OVER (PARTITION BY base_currency, quote_currency ORDER BY fetched_at DESC, id DESC) = 1
