-- Items whose unit price differs from the product's current price.
SELECT i.id, i.product_id, i.price AS item_price, p.price AS current_price,
       CASE WHEN i.price <> 0 THEN p.price / i.price - 1 END AS change
FROM shop_order_items i
JOIN shop_products p ON p.product_id = i.product_id
WHERE i.price <> p.price
