-- Every line is a range of its product's units, and a sale takes its overlap with each receipt.
WITH sales AS (
    SELECT i.*, sum(quantity) OVER (PARTITION BY product_id ORDER BY order_date, o.id, i.id) AS through
    FROM sales_order_items i JOIN sales_orders o ON o.id = i.order_id
    WHERE quantity > 0 AND status IN ('shipped', 'completed')
), receipts AS (
    SELECT i.*, sum(quantity) OVER (PARTITION BY product_id ORDER BY order_date, o.id, i.id) AS through
    FROM booked_purchase_items i JOIN booked_purchase_orders o ON o.id = i.po_id
    WHERE quantity > 0 AND status = 'received'
), shares AS (
    SELECT s.id, r.unit_cost,
        least(s.through, r.through) - greatest(s.through - s.quantity, r.through - r.quantity) AS units
    FROM sales s JOIN receipts r
        ON r.product_id = s.product_id AND r.through > s.through - s.quantity AND r.through - r.quantity < s.through
)
SELECT id AS item_id, order_id, product_id, quantity, coalesce(sum(units), 0)::INT AS costed_quantity,
    coalesce(sum(units::BIGINT * unit_cost), 0)::DECIMAL(34, 2) AS cost_thb, count(units) AS receipt_lines
FROM sales LEFT JOIN shares USING (id) GROUP BY ALL
