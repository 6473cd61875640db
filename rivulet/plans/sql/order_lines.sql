-- Items joined with their order and product.
SELECT i.id, i.order_id, o.customer_id, o.order_date, i.product_id,
       p.name AS product_name, p.category, i.quantity, i.price, p.price AS product_price
FROM shop_order_items i
JOIN shop_orders o ON o.order_id = i.order_id
JOIN shop_products p ON p.product_id = i.product_id
