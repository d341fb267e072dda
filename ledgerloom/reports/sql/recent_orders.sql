SELECT * FROM sales_orders WHERE status <> 'cancelled' AND order_date::DATE >= DATE '2025-06-23'
