WITH suppliers AS (
    SELECT id, coalesce(fault, CASE WHEN id > min(id) OVER (PARTITION BY code, fault) THEN 'duplicate' END) AS fault
    FROM (
        SELECT *, CASE
            WHEN length(code) > 20 OR length(name) > 200 OR length(email) > 255 OR length(phone) > 50 THEN 'invalid'
        END AS fault FROM booked_suppliers
    )
), orders AS (
    SELECT id, coalesce(fault, CASE WHEN id > min(id) OVER (PARTITION BY po_no, fault) THEN 'duplicate' END) AS fault
    FROM (
        SELECT *, CASE
            WHEN length(po_no) > 30 OR status NOT IN ('draft', 'sent', 'received', 'cancelled') THEN 'invalid'
            WHEN supplier_id NOT IN (SELECT id FROM suppliers WHERE fault IS NULL) THEN 'orphan'
        END AS fault FROM booked_purchase_orders
    )
), lines AS (
    SELECT CASE
        WHEN po_id NOT IN (SELECT id FROM orders WHERE fault IS NULL) OR product_id NOT IN (SELECT id FROM products)
        THEN 'orphan'
    END AS fault FROM booked_purchase_items
), counts AS (
    SELECT table_name, count(offered) AS offered, count(fault) AS bad,
        count(*) FILTER (fault = 'invalid') AS invalid_rows, count(*) FILTER (fault = 'orphan') AS orphan_rows,
        count(*) FILTER (fault = 'duplicate') AS duplicate_rows
    FROM (VALUES ('suppliers'), ('purchase_orders'), ('purchase_order_items')) targets(table_name) LEFT JOIN (
        SELECT 'suppliers' AS offered, fault FROM suppliers
        UNION ALL SELECT 'purchase_orders', fault FROM orders
        UNION ALL SELECT 'purchase_order_items', fault FROM lines
    ) ON offered = table_name
    GROUP BY table_name
)
SELECT table_name, 1 AS attempt, if(bad > 0, 'refused', 'inserted') AS outcome, offered AS rows_offered,
    invalid_rows, orphan_rows, duplicate_rows, if(bad > 0, 0, offered) AS table_rows
FROM counts
UNION ALL
SELECT table_name, 2, 'inserted', offered - bad, 0, 0, 0, offered - bad FROM counts WHERE bad > 0
