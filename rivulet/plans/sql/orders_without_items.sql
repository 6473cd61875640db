-- Orders with no item rows.
SELECT o.*
FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM shop_order_items i WHERE i.order_id = o.order_id)
