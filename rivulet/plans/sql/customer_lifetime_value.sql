-- Per customer: order count, total spent, first and last order dates.
SELECT c.customer_id,
       count(o.order_id) AS order_count,
       coalesce(CAST(sum(CAST(o.total_amount AS DECIMAL(18, 2))) AS DOUBLE), 0.0) AS total_spent,
       min(o.order_date) AS first_order_date,
       max(o.order_date) AS last_order_date
FROM shop_customers c
LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id
