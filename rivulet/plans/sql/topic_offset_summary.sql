-- Per topic partition: distinct records, offset range, tombstones and time range.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", value IS NULL AS tomb, "timestamp" FROM change_records
)
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) FILTER (WHERE tomb) AS tombstones,
       timezone('UTC', min("timestamp")) AS first_timestamp, timezone('UTC', max("timestamp")) AS last_timestamp
FROM r
GROUP BY topic, "partition"
