-- uses: latest_exchange_rates
-- leaves out: id, rate
SELECT base_currency, quote_currency, TIMESTAMPTZ '2025-06-30 12:00:00+00' AS fetched_at,
    id AS previous_id, rate AS previous_rate
FROM latest_exchange_rates
