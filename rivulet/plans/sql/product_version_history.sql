-- Product versions in offset order, valid until the key's next kept record.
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
), n AS (
  SELECT *, lead(timezone('UTC', "timestamp")) OVER (PARTITION BY key_id ORDER BY "offset") AS valid_to,
         lead("offset") OVER (PARTITION BY key_id ORDER BY "offset") AS next_offset
  FROM e
)
SELECT key_id AS product_id, "offset", CASE WHEN json_type(j, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.price') AS DOUBLE) END AS price, CASE WHEN json_type(j, '$.stock') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.stock') AS INTEGER) END AS stock,
       timezone('UTC', "timestamp") AS valid_from, valid_to, next_offset IS NULL AS is_current
FROM n
WHERE value IS NOT NULL
