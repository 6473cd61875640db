-- Order records logged two or more UTC days after their order day.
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
  SELECT "partition", "offset", CASE WHEN json_type(j, '$.order_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.order_id') AS BIGINT) END AS order_id,
         CASE WHEN json_type(j, '$.order_date') IN ('UBIGINT', 'BIGINT') THEN DATE '1970-01-01' + TRY_CAST(json_extract_string(j, '$.order_date') AS INTEGER) WHEN json_type(j, '$.order_date') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.order_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(TRY_STRPTIME(json_extract_string(j, '$.order_date'), '%Y-%m-%d') AS DATE) END AS d, timezone('UTC', "timestamp") AS arrived_at
  FROM j
)
SELECT "partition", "offset", order_id, CAST(d AS TIMESTAMP) AS order_date, arrived_at,
       CAST(date_diff('day', d, CAST(arrived_at AS DATE)) AS INTEGER) AS delay_days
FROM s
WHERE d IS NOT NULL AND date_diff('day', d, CAST(arrived_at AS DATE)) >= 2
