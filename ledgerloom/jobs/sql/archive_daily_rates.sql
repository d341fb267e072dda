SELECT base_currency, quote_currency, fetched_at::DATE AS rate_date, first(rate ORDER BY fetched_at, id) AS open_rate,
    max(rate) AS high_rate, min(rate) AS low_rate, last(rate ORDER BY fetched_at, id) AS close_rate,
    count(*) AS quote_count
FROM exchange_rates GROUP BY ALL
