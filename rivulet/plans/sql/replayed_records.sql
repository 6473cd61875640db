-- Records present on two or more rows of the log.
SELECT topic, "partition", "offset", count(*) AS copies
FROM change_records
GROUP BY topic, "partition", "offset"
HAVING count(*) >= 2
