-- Current order items with their current order, customer and product: per topic and key the
-- highest-offset record wins, winning tombstones delete.
WITH t AS (
  SELECT DISTINCT topic, "partition", "offset", value, decode(value) AS txt,
         TRY_CAST(regexp_extract(decode(key), '^\{"[^"]+":(-?[0-9]+)\}$', 1) AS BIGINT) AS key_id
  FROM change_records
), e AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT' THEN CAST(txt AS JSON) END AS j
  FROM t
), w AS (
  SELECT replace(topic, 'business.public.', '') AS entity, key_id, j, value
  FROM e WHERE key_id IS NOT NULL AND (value IS NULL OR j IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY topic, key_id ORDER BY "offset" DESC) = 1
), f AS (
  SELECT entity, key_id,
         CASE WHEN json_type(j, '$.order_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.order_id') AS BIGINT) END AS order_id,
         CASE WHEN json_type(j, '$.customer_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.customer_id') AS BIGINT) END AS customer_id,
         CASE WHEN json_type(j, '$.product_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.product_id') AS BIGINT) END AS product_id,
         CASE WHEN json_type(j, '$.quantity') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.quantity') AS INTEGER) END AS quantity,
         CASE WHEN json_type(j, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.price') AS DOUBLE) END AS price,
         CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
         CASE WHEN json_type(j, '$.category') = 'VARCHAR' THEN json_extract_string(j, '$.category') END AS category,
         CAST(CASE WHEN json_type(j, '$.order_date') IN ('UBIGINT', 'BIGINT') THEN DATE '1970-01-01' + TRY_CAST(json_extract_string(j, '$.order_date') AS INTEGER)
                   WHEN json_type(j, '$.order_date') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.order_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN TRY_CAST(TRY_STRPTIME(json_extract_string(j, '$.order_date'), '%Y-%m-%d') AS DATE) END AS TIMESTAMP) AS order_date
  FROM w WHERE value IS NOT NULL
)
SELECT i.key_id AS id, i.order_id, o.customer_id, c.name AS customer_name, o.order_date, i.product_id,
       p.name AS product_name, p.category, i.quantity, i.price
FROM f i
LEFT JOIN f o ON o.entity = 'orders' AND o.key_id = i.order_id
LEFT JOIN f c ON c.entity = 'customers' AND c.key_id = o.customer_id
LEFT JOIN f p ON p.entity = 'products' AND p.key_id = i.product_id
WHERE i.entity = 'order_items'
