-- Every distinct record with its key id and whether its value is NULL.
SELECT DISTINCT topic, "partition", "offset",
       TRY_CAST(regexp_extract(decode(key), '^\{"[^"]+":(-?[0-9]+)\}$', 1) AS BIGINT) AS key_id,
       value IS NULL AS is_deleted
FROM change_records
