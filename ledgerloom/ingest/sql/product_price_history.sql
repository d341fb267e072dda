-- uses: valid_records
WITH prices AS (
    SELECT natural_key AS sku, value['unit_price']::DECIMAL(12, 2) AS unit_price, received_at, record_id
    FROM valid_records WHERE table_name = 'products' AND write_mode = 'upsert'
    QUALIFY row_number() OVER (PARTITION BY sku, received_at ORDER BY record_id DESC) = 1
), starts AS (
    SELECT * FROM prices
    QUALIFY unit_price IS DISTINCT FROM lag(unit_price) OVER (PARTITION BY sku ORDER BY received_at)
)
SELECT sku, (row_number() OVER by_time)::INT AS version_no, unit_price, received_at AS valid_from,
    lead(received_at) OVER by_time AS valid_to, record_id
FROM starts WINDOW by_time AS (PARTITION BY sku ORDER BY received_at)
