-- The five orders with the highest order id.
SELECT order_id, customer_id, order_date, total_amount
FROM shop_orders
ORDER BY order_id DESC
LIMIT 5
