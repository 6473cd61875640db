-- Customers files split into text fields named by each file's header.
WITH customers_l AS (
  SELECT file, line_no, line FROM csv_lines WHERE starts_with(file, 'customers-')
), customers_h AS (
  SELECT file, list_transform(regexp_extract_all(line, '("(?:[^"]|"")*"|[^,]*)(?:,|$)', 1), lambda x: NULLIF(CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END, '')) AS hdr FROM customers_l WHERE line_no = 1
), customers_d AS (
  SELECT file, line_no, regexp_extract_all(line, '("(?:[^"]|"")*"|[^,]*)(?:,|$)', 1) AS f FROM customers_l WHERE line_no > 1 AND length(line) > 0
), customers_text AS (
  SELECT d.file, d.line_no,
         NULLIF(CASE WHEN length(f[list_position(h.hdr, 'customer_id')]) >= 2 AND starts_with(f[list_position(h.hdr, 'customer_id')], '"') AND ends_with(f[list_position(h.hdr, 'customer_id')], '"') THEN replace(substring(f[list_position(h.hdr, 'customer_id')], 2, length(f[list_position(h.hdr, 'customer_id')]) - 2), '""', '"') ELSE f[list_position(h.hdr, 'customer_id')] END, '') AS customer_id,
         NULLIF(CASE WHEN length(f[list_position(h.hdr, 'name')]) >= 2 AND starts_with(f[list_position(h.hdr, 'name')], '"') AND ends_with(f[list_position(h.hdr, 'name')], '"') THEN replace(substring(f[list_position(h.hdr, 'name')], 2, length(f[list_position(h.hdr, 'name')]) - 2), '""', '"') ELSE f[list_position(h.hdr, 'name')] END, '') AS name,
         NULLIF(CASE WHEN length(f[list_position(h.hdr, 'email')]) >= 2 AND starts_with(f[list_position(h.hdr, 'email')], '"') AND ends_with(f[list_position(h.hdr, 'email')], '"') THEN replace(substring(f[list_position(h.hdr, 'email')], 2, length(f[list_position(h.hdr, 'email')]) - 2), '""', '"') ELSE f[list_position(h.hdr, 'email')] END, '') AS email,
         NULLIF(CASE WHEN length(f[list_position(h.hdr, 'registration_date')]) >= 2 AND starts_with(f[list_position(h.hdr, 'registration_date')], '"') AND ends_with(f[list_position(h.hdr, 'registration_date')], '"') THEN replace(substring(f[list_position(h.hdr, 'registration_date')], 2, length(f[list_position(h.hdr, 'registration_date')]) - 2), '""', '"') ELSE f[list_position(h.hdr, 'registration_date')] END, '') AS registration_date
  FROM customers_d d LEFT JOIN customers_h h ON h.file = d.file
), customers_conv AS (
  SELECT file, line_no, CASE WHEN regexp_full_match(NULLIF(trim(customer_id), ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(trim(customer_id), '') AS BIGINT) END AS customer_id, NULLIF(trim(name), '') AS name, NULLIF(trim(email), '') AS email, CASE WHEN regexp_full_match(NULLIF(trim(registration_date), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(TRY_STRPTIME(NULLIF(trim(registration_date), ''), '%Y-%m-%d') AS DATE) END AS registration_date
  FROM customers_text
)
SELECT file, line_no, customer_id, name, email, registration_date FROM customers_text
