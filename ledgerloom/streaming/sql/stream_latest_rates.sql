-- uses: latest_exchange_rates
SELECT * FROM latest_exchange_rates
