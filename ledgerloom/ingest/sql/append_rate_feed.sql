-- uses: valid_records
-- leaves out: id
SELECT 'stored' AS origin, id AS source_id, base_currency, quote_currency, rate, fetched_at FROM exchange_rates
UNION ALL
SELECT 'inbound', record_id, value['base_currency'], value['quote_currency'], value['rate']::DECIMAL(18, 6),
    value['fetched_at']::TIMESTAMPTZ
FROM valid_records WHERE table_name = 'exchange_rates' AND write_mode = 'insert'
