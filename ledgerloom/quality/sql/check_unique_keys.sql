-- uses: valid_records, stored_keys
WITH holders AS (
    SELECT table_name, id, natural_key, NULL AS record_id FROM stored_keys
    UNION ALL
    SELECT table_name, sent_id, natural_key, record_id FROM valid_records WHERE write_mode = 'insert'
), key_names(table_name, key_name) AS (VALUES
    ('departments', 'name'), ('employees', 'email'), ('customers', 'code'), ('suppliers', 'code'),
    ('product_categories', 'name'), ('products', 'sku'), ('inventory', 'product_id|warehouse'),
    ('sales_orders', 'order_no'), ('purchase_orders', 'po_no'), ('invoices', 'invoice_no')
)
SELECT table_name, key_name, key_value, count(*) - count(record_id) AS stored_rows, count(record_id) AS inbound_rows,
    min(record_id) AS first_record_id
FROM (
    SELECT table_name, 'id' AS key_name, id::TEXT AS key_value, record_id FROM holders WHERE id IS NOT NULL
    UNION ALL
    SELECT table_name, key_name, natural_key, record_id FROM holders JOIN key_names USING (table_name)
)
GROUP BY ALL HAVING count(*) > 1
