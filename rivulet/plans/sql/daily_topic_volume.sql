-- Per topic and UTC day of the record time: distinct records, tombstones, distinct keys.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", key, value IS NULL AS tomb,
         CAST(timezone('UTC', "timestamp") AS DATE) AS day
  FROM change_records
)
SELECT topic, day, count(*) AS records, count(*) FILTER (WHERE tomb) AS tombstones, count(DISTINCT key) AS keys
FROM r
GROUP BY topic, day
