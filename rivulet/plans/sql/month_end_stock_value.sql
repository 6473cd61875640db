-- Stock and its value per category at each month's end, from the record then in force for each product.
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
), m AS (
  SELECT CAST(unnest(range(date_trunc('month', min(timezone('UTC', "timestamp"))),
                           date_trunc('month', max(timezone('UTC', "timestamp"))) + INTERVAL 1 DAY, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM e
), f AS (
  SELECT month, key_id, max_by(struct_pack(gone := value IS NULL, j := j), "offset") AS w
  FROM m JOIN e ON timezone('UTC', "timestamp") < month + INTERVAL 1 MONTH
  GROUP BY month, key_id
), s AS (
  SELECT month,
         CASE WHEN json_type(w.j, '$.category') = 'VARCHAR' THEN json_extract_string(w.j, '$.category') END AS category,
         CASE WHEN json_type(w.j, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(w.j, '$.price') AS DOUBLE) END AS price,
         CASE WHEN json_type(w.j, '$.stock') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(w.j, '$.stock') AS INTEGER) END AS stock
  FROM f WHERE NOT w.gone
)
SELECT last_day(month) AS month_end, category, count(*) AS products, CAST(sum(stock) AS BIGINT) AS units,
       CAST(sum(CAST(price AS DECIMAL(18, 2)) * stock) AS DOUBLE) AS stock_value
FROM s
GROUP BY month, category
