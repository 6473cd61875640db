-- Current products: per key the highest-offset record; winning tombstones delete.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp"
  FROM change_records
  WHERE topic = 'business.public.products'
), t AS (
  SELECT *, decode(value) AS txt,
         TRY_CAST(regexp_extract(decode(key), '^\{"[^"]+":(-?[0-9]+)\}$', 1) AS BIGINT) AS key_id
  FROM r
), j AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT' THEN CAST(txt AS JSON) END AS j
  FROM t
), e AS (
  SELECT * FROM j WHERE key_id IS NOT NULL AND (value IS NULL OR j IS NOT NULL)
), w AS (
  SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY key_id ORDER BY "offset" DESC) = 1
)
SELECT key_id AS product_id,
       CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
       CASE WHEN json_type(j, '$.category') = 'VARCHAR' THEN json_extract_string(j, '$.category') END AS category,
       CASE WHEN json_type(j, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.price') AS DOUBLE) END AS price,
       CASE WHEN json_type(j, '$.stock') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.stock') AS INTEGER) END AS stock,
       "offset"
FROM w
WHERE value IS NOT NULL
