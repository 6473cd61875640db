-- Landed customers topic: one row per distinct record, decoded field by field; dates as 00:00 UTC.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp"
  FROM change_records
  WHERE topic = 'business.public.customers'
), t AS (
  SELECT *, decode(value) AS txt,
         TRY_CAST(regexp_extract(decode(key), '^\{"[^"]+":(-?[0-9]+)\}$', 1) AS BIGINT) AS key_id
  FROM r
), j AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT' THEN CAST(txt AS JSON) END AS j
  FROM t
)
SELECT CASE WHEN json_type(j, '$.customer_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.customer_id') AS BIGINT) END AS customer_id,
       CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
       CASE WHEN json_type(j, '$.email') = 'VARCHAR' THEN json_extract_string(j, '$.email') END AS email,
       CAST(CASE WHEN json_type(j, '$.registration_date') IN ('UBIGINT', 'BIGINT') THEN DATE '1970-01-01' + TRY_CAST(json_extract_string(j, '$.registration_date') AS INTEGER) WHEN json_type(j, '$.registration_date') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.registration_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(TRY_STRPTIME(json_extract_string(j, '$.registration_date'), '%Y-%m-%d') AS DATE) END AS TIMESTAMP) AS registration_date,
       "partition", "offset"
FROM j
