-- Orders from 2024-01-01 on get dense ids after the highest earlier order id.
SELECT order_id AS old_order_id,
       (SELECT coalesce(max(order_id), 0) FROM shop_orders WHERE order_date < DATE '2024-01-01')
         + row_number() OVER (ORDER BY order_date, customer_id, total_amount, order_id) AS new_id
FROM shop_orders
WHERE NOT (order_date < DATE '2024-01-01') OR order_date IS NULL
