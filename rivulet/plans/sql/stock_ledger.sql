-- Stock level after each distinct move, applied one at a time per product in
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
SELECT move_id, product_id, timezone('UTC', moved_at) AS moved_at, delta,
       CAST(level_after AS INTEGER) AS level_after
FROM l
