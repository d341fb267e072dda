-- The valid records with their sent id and their natural key as text.
-- uses: record_verdicts
SELECT *, TRY_CAST(value['id'] AS BIGINT) AS sent_id,
    CASE table_name
        WHEN 'departments' THEN value['name']
        WHEN 'product_categories' THEN value['name']
        WHEN 'employees' THEN value['email']
        WHEN 'inventory' THEN TRY_CAST(value['product_id'] AS BIGINT) || '|' || value['warehouse']
        ELSE coalesce(value['code'], value['sku'], value['order_no'], value['po_no'], value['invoice_no'])
    END AS natural_key
FROM record_verdicts WHERE verdict = 'valid'
