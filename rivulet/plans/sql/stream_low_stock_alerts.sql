-- Falls of a product's stock below ten units, its records taken in offset order.
WITH r AS (
  SELECT DISTINCT "partition", "offset", "timestamp" AS ts, value IS NULL AS ended,
         CASE WHEN json_valid(decode(value)) AND json_type(CAST(decode(value) AS JSON)) = 'OBJECT' THEN CAST(decode(value) AS JSON) END AS j,
         TRY_CAST(regexp_extract(decode(key), '^\{"[^"]+":(-?[0-9]+)\}$', 1) AS BIGINT) AS product_id
  FROM change_records WHERE topic = 'business.public.products'
), levels AS (
  SELECT *, CASE WHEN json_type(j, '$.stock') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.stock') AS INTEGER) END AS stock FROM r
), linked AS (
  SELECT *, lag(stock) OVER (PARTITION BY product_id ORDER BY "offset") AS previous_stock
  FROM levels WHERE product_id IS NOT NULL AND (ended OR stock IS NOT NULL)
)
SELECT product_id, "offset", stock, previous_stock, ts AS alerted_at
FROM linked WHERE stock < 10 AND (previous_stock IS NULL OR previous_stock >= 10)
