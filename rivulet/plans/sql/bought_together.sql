-- The five products most often found in the same orders as each product.
WITH held AS (
  SELECT DISTINCT order_id, product_id FROM shop_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), counted AS (
  SELECT a.product_id, b.product_id AS partner_id, count(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, partner_id) AS rank FROM counted
)
SELECT product_id, rank, partner_id, orders_together,
       orders_together / (SELECT count(*) FROM held h WHERE h.product_id = ranked.product_id) AS share
FROM ranked WHERE rank <= 5
