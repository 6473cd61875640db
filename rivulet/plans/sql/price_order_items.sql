-- Items with the product's current unit price in place of their own.
SELECT i.id, i.order_id, i.product_id, i.quantity, p.price
FROM shop_order_items i
LEFT JOIN shop_products p ON p.product_id = i.product_id
