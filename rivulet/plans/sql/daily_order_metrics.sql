-- Order count and sales (summed to the cent) per UTC day of the orders table.
SELECT CAST(order_date AS TIMESTAMP) AS window_start,
       CAST(order_date AS TIMESTAMP) + INTERVAL 1 DAY AS window_end,
       count(order_id) AS order_count,
       CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_sales
FROM shop_orders
WHERE order_date IS NOT NULL
GROUP BY order_date
