-- Daily order metrics over the current orders rebuilt from the log.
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
), e AS (
  SELECT * FROM j WHERE key_id IS NOT NULL AND (value IS NULL OR j IS NOT NULL)
), w AS (
  SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY key_id ORDER BY "offset" DESC) = 1
)
, s AS (
  SELECT CASE WHEN json_type(j, '$.order_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.order_id') AS BIGINT) END AS order_id, CASE WHEN json_type(j, '$.customer_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.customer_id') AS BIGINT) END AS customer_id, CASE WHEN json_type(j, '$.order_date') IN ('UBIGINT', 'BIGINT') THEN DATE '1970-01-01' + TRY_CAST(json_extract_string(j, '$.order_date') AS INTEGER) WHEN json_type(j, '$.order_date') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.order_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(TRY_STRPTIME(json_extract_string(j, '$.order_date'), '%Y-%m-%d') AS DATE) END AS order_date, CASE WHEN json_type(j, '$.total_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.total_amount') AS DOUBLE) END AS total_amount FROM w WHERE value IS NOT NULL
)
SELECT CAST(order_date AS TIMESTAMP) AS window_start,
       CAST(order_date AS TIMESTAMP) + INTERVAL 1 DAY AS window_end,
       count(order_id) AS order_count,
       CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_sales
FROM s
WHERE order_date IS NOT NULL
GROUP BY order_date
