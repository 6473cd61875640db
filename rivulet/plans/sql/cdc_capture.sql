-- Change events from prior_products to shop_products; NULL equals NULL.
SELECT coalesce(n.product_id, o.product_id) AS product_id,
       CASE WHEN o.product_id IS NULL THEN 'c' WHEN n.product_id IS NULL THEN 'd' ELSE 'u' END AS op,
       n.name, n.category, n.price, n.stock
FROM prior_products o
FULL OUTER JOIN shop_products n ON n.product_id = o.product_id
WHERE o.product_id IS NULL OR n.product_id IS NULL
   OR o.name IS DISTINCT FROM n.name OR o.category IS DISTINCT FROM n.category
   OR o.price IS DISTINCT FROM n.price OR o.stock IS DISTINCT FROM n.stock
