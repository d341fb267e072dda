-- uses: sold_lines
WITH stock AS (
    SELECT id AS product_id, cost_price,
        (SELECT coalesce(sum(quantity), 0)::BIGINT FROM inventory WHERE product_id = p.id) AS on_hand,
        (
            SELECT coalesce(sum(quantity), 0)::BIGINT FROM sold_lines
            WHERE product_id = p.id AND order_date::DATE BETWEEN DATE '2025-06-02' AND DATE '2025-06-29'
        ) AS units_28d
    FROM products p
)
SELECT product_id, on_hand, (on_hand * cost_price)::DECIMAL(34, 2) AS stock_value, units_28d,
    CASE WHEN units_28d > 0 THEN greatest(on_hand, 0) * 28 / units_28d END AS days_of_cover
FROM stock
