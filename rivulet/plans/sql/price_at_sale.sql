-- Order item records beside the price in their product's record in force at that time.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, value IS NULL AS gone,
         CASE WHEN json_valid(decode(value)) AND json_type(CAST(decode(value) AS JSON)) = 'OBJECT' THEN CAST(decode(value) AS JSON) END AS j,
         TRY_CAST(regexp_extract(decode(key), '^\{"[^"]+":(-?[0-9]+)\}$', 1) AS BIGINT) AS key_id
  FROM change_records WHERE topic IN ('business.public.order_items', 'business.public.products')
), d AS (
  SELECT *, CASE WHEN json_type(j, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.price') AS DOUBLE) END AS price
  FROM r
), i AS (
  SELECT "partition", "offset", ts, price,
         CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS id,
         CASE WHEN json_type(j, '$.product_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.product_id') AS BIGINT) END AS product_id
  FROM d WHERE topic = 'business.public.order_items'
), p AS (
  SELECT key_id, "offset" AS at, ts, {'price': price} AS listed FROM d WHERE topic = 'business.public.products' AND (gone OR j IS NOT NULL)
)
SELECT i."partition", i."offset", i.id, i.product_id, i.ts AS sold_at, i.price AS item_price, arg_max(p.listed, p.at).price AS listed_price
FROM i LEFT JOIN p ON p.key_id = i.product_id AND p.ts <= i.ts
WHERE i.product_id IS NOT NULL
GROUP BY ALL
