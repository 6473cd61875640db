-- Landed order_items topic: one row per distinct record, decoded field by field; dates as 00:00 UTC.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp"
  FROM change_records
  WHERE topic = 'business.public.order_items'
), t AS (
  SELECT *, decode(value) AS txt,
         TRY_CAST(regexp_extract(decode(key), '^\{"[^"]+":(-?[0-9]+)\}$', 1) AS BIGINT) AS key_id
  FROM r
), j AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT' THEN CAST(txt AS JSON) END AS j
  FROM t
)
SELECT CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS id,
       CASE WHEN json_type(j, '$.order_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.order_id') AS BIGINT) END AS order_id,
       CASE WHEN json_type(j, '$.product_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.product_id') AS BIGINT) END AS product_id,
       CASE WHEN json_type(j, '$.quantity') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.quantity') AS INTEGER) END AS quantity,
       CASE WHEN json_type(j, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.price') AS DOUBLE) END AS price,
       "partition", "offset"
FROM j
