WITH lines AS (
    SELECT supplier_id, date_trunc('month', order_date)::DATE AS order_month, po_id, quantity::BIGINT AS units,
        unit_cost, cost_price, min(unit_cost) OVER (PARTITION BY product_id, order_month) AS best_cost
    FROM booked_purchase_items i
        JOIN booked_purchase_orders o ON o.id = i.po_id JOIN products p ON p.id = i.product_id
    WHERE quantity > 0 AND unit_cost > 0 AND status IN ('sent', 'received')
)
SELECT supplier_id, order_month, name AS supplier_name, count(DISTINCT po_id) AS order_count,
    sum(units * unit_cost)::DECIMAL(34, 2) AS spend,
    (sum(units * unit_cost) - sum(units * cost_price))::DECIMAL(34, 2) AS over_standard,
    (sum(units * unit_cost) - sum(units * best_cost))::DECIMAL(34, 2) AS over_best
FROM lines LEFT JOIN booked_suppliers s ON s.id = supplier_id GROUP BY ALL
