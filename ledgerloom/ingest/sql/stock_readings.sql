-- The valid inventory upserts, typed.
-- uses: valid_records
SELECT record_id, value['product_id']::BIGINT AS product_id, value['warehouse'] AS warehouse,
    value['quantity']::INT AS quantity, value['updated_at']::TIMESTAMPTZ AS updated_at
FROM valid_records WHERE table_name = 'inventory' AND write_mode = 'upsert'
