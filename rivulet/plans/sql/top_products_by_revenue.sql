-- The ten products with the highest item revenue, ties by product id.
WITH r AS (
  SELECT product_id, sum(CAST(price AS DECIMAL(18, 2)) * quantity) AS rev, sum(quantity) AS units
  FROM shop_order_items GROUP BY product_id
)
SELECT CAST(row_number() OVER (ORDER BY r.rev DESC, r.product_id) AS INTEGER) AS rank,
       r.product_id, p.name AS product_name, CAST(r.rev AS DOUBLE) AS revenue, CAST(r.units AS BIGINT) AS units
FROM r
LEFT JOIN shop_products p ON p.product_id = r.product_id
ORDER BY rank
LIMIT 10
