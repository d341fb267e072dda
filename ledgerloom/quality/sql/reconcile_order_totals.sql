SELECT o.id AS order_id, total_amount, count(i.id) AS line_count,
    coalesce(sum(quantity * unit_price::DECIMAL(24, 2)), 0)::DECIMAL(34, 2) AS line_total,
    (total_amount - line_total)::DECIMAL(34, 2) AS difference
FROM sales_orders o LEFT JOIN sales_order_items i ON i.order_id = o.id
GROUP BY o.id, total_amount HAVING difference <> 0
