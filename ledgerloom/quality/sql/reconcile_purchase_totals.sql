SELECT o.id AS po_id, po_no, supplier_id, status, total_amount, count(i.id) AS line_count,
    coalesce(sum(quantity::BIGINT * unit_cost), 0)::DECIMAL(34, 2) AS line_total,
    (total_amount - line_total)::DECIMAL(34, 2) AS difference
FROM booked_purchase_orders o LEFT JOIN booked_purchase_items i ON i.po_id = o.id
GROUP BY o.id, po_no, supplier_id, status, total_amount HAVING difference <> 0
