-- New images of created and changed products relative to prior_products.
SELECT n.product_id, n.name, n.category, n.price, n.stock
FROM shop_products n
LEFT JOIN prior_products o ON o.product_id = n.product_id
WHERE o.product_id IS NULL
   OR o.name IS DISTINCT FROM n.name OR o.category IS DISTINCT FROM n.category
   OR o.price IS DISTINCT FROM n.price OR o.stock IS DISTINCT FROM n.stock
