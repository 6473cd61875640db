-- Current stock of each product beside the level its moves lead to (opening at the earlier copy).
-- (moved_at, move_id) order and floored at zero, opening at the earlier copy.
WITH RECURSIVE m AS (
  SELECT DISTINCT move_id, product_id, moved_at, delta FROM stock_moves
), o AS (
  SELECT m.*, row_number() OVER (PARTITION BY product_id ORDER BY moved_at, move_id) AS rn FROM m
), l AS (
  SELECT o.move_id, o.product_id, o.moved_at, o.delta, o.rn,
         greatest(0, coalesce(p.stock, 0) + o.delta) AS level_after
  FROM o LEFT JOIN prior_products p ON p.product_id = o.product_id
  WHERE o.rn = 1
  UNION ALL
  SELECT o.move_id, o.product_id, o.moved_at, o.delta, o.rn, greatest(0, l.level_after + o.delta)
  FROM l JOIN o ON o.product_id = l.product_id AND o.rn = l.rn + 1
)
, fin AS (
  SELECT product_id, CAST(arg_max(level_after, rn) AS INTEGER) AS final_level FROM l GROUP BY product_id
), ids AS (
  SELECT product_id FROM shop_products UNION SELECT product_id FROM prior_products UNION SELECT product_id FROM fin
)
SELECT ids.product_id, s.stock AS shop_stock, coalesce(fin.final_level, p.stock) AS ledger_stock,
       s.stock - coalesce(fin.final_level, p.stock) AS difference
FROM ids
LEFT JOIN shop_products s ON s.product_id = ids.product_id
LEFT JOIN prior_products p ON p.product_id = ids.product_id
LEFT JOIN fin ON fin.product_id = ids.product_id
