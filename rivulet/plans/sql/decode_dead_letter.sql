-- Order records with a value that is not one object, has a mistyped known field or lacks order_id.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp"
  FROM change_records
  WHERE topic = 'business.public.orders'
), t AS (
  SELECT *, decode(value) AS txt,
         TRY_CAST(regexp_extract(decode(key), '^\{"[^"]+":(-?[0-9]+)\}$', 1) AS BIGINT) AS key_id
  FROM r
), j AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT' THEN CAST(txt AS JSON) END AS j
  FROM t
), s AS (
  SELECT "partition", "offset", txt, j,
         json_type(j, '$.order_id') AS t_id, json_type(j, '$.customer_id') AS t_c,
         json_type(j, '$.order_date') AS t_d, json_type(j, '$.total_amount') AS t_a
  FROM j WHERE value IS NOT NULL
)
SELECT "partition", "offset", txt AS raw_value
FROM s
WHERE j IS NULL
   OR t_id IS NULL OR t_id = 'NULL' OR t_id NOT IN ('UBIGINT', 'BIGINT')
   OR CASE WHEN json_type(j, '$.order_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.order_id') AS BIGINT) END IS NULL
   OR (t_c IS NOT NULL AND t_c <> 'NULL' AND (t_c NOT IN ('UBIGINT', 'BIGINT') OR CASE WHEN json_type(j, '$.customer_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.customer_id') AS BIGINT) END IS NULL))
   OR (t_a IS NOT NULL AND t_a <> 'NULL' AND t_a NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE'))
   OR (t_d IS NOT NULL AND t_d <> 'NULL' AND t_d NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT'))
