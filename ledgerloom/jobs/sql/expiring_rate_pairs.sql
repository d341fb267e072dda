-- uses: latest_exchange_rates
SELECT *, fetched_at < TIMESTAMPTZ '2025-05-31 12:00:00+00' AS expired
FROM latest_exchange_rates WHERE fetched_at < TIMESTAMPTZ '2025-06-07 12:00:00+00'
