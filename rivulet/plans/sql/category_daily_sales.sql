-- Units, revenue and distinct orders per order day and product category.
SELECT o.order_date, p.category,
       CAST(sum(i.quantity) AS BIGINT) AS units,
       CAST(sum(CAST(i.price AS DECIMAL(18, 2)) * i.quantity) AS DOUBLE) AS revenue,
       count(DISTINCT i.order_id) AS orders
FROM shop_order_items i
JOIN shop_orders o ON o.order_id = i.order_id
JOIN shop_products p ON p.product_id = i.product_id
GROUP BY o.order_date, p.category
