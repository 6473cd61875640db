-- Customers with their orders; customers without orders keep one row of NULLs.
SELECT c.customer_id, c.name, o.order_id, o.order_date, o.total_amount
FROM shop_customers c
LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
