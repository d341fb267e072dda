-- uses: load_erp_tables
-- leaves out: id
WITH categories AS (
    SELECT sent_id FROM valid_records JOIN load_erp_tables USING (record_id, table_name)
    WHERE table_name = 'product_categories' AND outcome = 'loaded'
), winners AS (
    SELECT value['category_id']::BIGINT AS category_id, natural_key AS sku, value['name'] AS name,
        value['unit_price']::DECIMAL(12, 2) AS unit_price, value['cost_price']::DECIMAL(12, 2) AS cost_price,
        value['reorder_level']::INT AS reorder_level, value['is_active']::BOOLEAN AS is_active,
        if(natural_key IN (SELECT p.sku FROM products p), 'updated', 'inserted') AS merge_result, record_id
    FROM valid_records
    WHERE table_name = 'products' AND write_mode = 'upsert' AND category_id IN (SELECT sent_id FROM categories)
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY received_at DESC, record_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT * EXCLUDE (id), 'kept', NULL FROM products ANTI JOIN winners USING (sku)
