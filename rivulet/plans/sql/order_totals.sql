-- Per order: exact sum of unit price times quantity over its items, and the item count.
SELECT order_id,
       CAST(sum(CAST(price AS DECIMAL(18, 2)) * quantity) AS DOUBLE) AS order_total,
       count(*) AS item_count
FROM shop_order_items
GROUP BY order_id
