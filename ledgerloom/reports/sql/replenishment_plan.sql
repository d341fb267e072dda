-- uses: sold_lines, valid_records
WITH inserts AS (
    SELECT * FROM valid_records WHERE write_mode = 'insert'
), open_purchases AS (
    SELECT value['product_id']::BIGINT AS product_id, value['quantity']::INT AS quantity
    FROM inserts
    WHERE table_name = 'purchase_order_items' AND value['po_id']::BIGINT IN (
        SELECT sent_id FROM inserts WHERE table_name = 'purchase_orders' AND value['status'] = 'sent'
    )
), stock AS (
    SELECT id AS product_id, reorder_level,
        (SELECT coalesce(sum(quantity), 0)::BIGINT FROM inventory WHERE product_id = p.id) AS on_hand,
        (SELECT coalesce(sum(quantity), 0)::BIGINT FROM sold_lines WHERE product_id = p.id AND status = 'confirmed')
            AS committed,
        (SELECT coalesce(sum(quantity), 0)::BIGINT FROM open_purchases WHERE product_id = p.id) AS on_order
    FROM products p WHERE is_active
)
SELECT *, on_hand + on_order - committed AS projected, reorder_level - projected + 1 AS order_quantity
FROM stock WHERE projected <= reorder_level
