-- Per product and UTC day of the distinct moves: units sold, written off, restocked, net change.
WITH m AS (SELECT DISTINCT move_id, product_id, moved_at, delta FROM stock_moves)
SELECT product_id, CAST(timezone('UTC', moved_at) AS DATE) AS day,
       count(*) AS moves,
       coalesce(sum(-delta) FILTER (WHERE delta < 0 AND delta >= -3), 0) AS sold,
       coalesce(sum(-delta) FILTER (WHERE delta < -3), 0) AS written_off,
       coalesce(sum(delta) FILTER (WHERE delta > 0), 0) AS restocked,
       sum(delta) AS net_change
FROM m
GROUP BY product_id, CAST(timezone('UTC', moved_at) AS DATE)
