-- The lines of orders that exist and are not cancelled.
SELECT i.*, customer_id, status, order_date, currency, date_trunc('month', order_date)::DATE AS order_month
FROM sales_order_items i JOIN sales_orders o ON o.id = i.order_id WHERE status <> 'cancelled'
