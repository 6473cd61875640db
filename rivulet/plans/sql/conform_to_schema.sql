-- Orders files' fields stripped and converted to the declared types.
WITH orders_l AS (
  SELECT file, line_no, line FROM csv_lines WHERE starts_with(file, 'orders-')
), orders_h AS (
  SELECT file, list_transform(regexp_extract_all(line, '("(?:[^"]|"")*"|[^,]*)(?:,|$)', 1), lambda x: NULLIF(CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END, '')) AS hdr FROM orders_l WHERE line_no = 1
), orders_d AS (
  SELECT file, line_no, regexp_extract_all(line, '("(?:[^"]|"")*"|[^,]*)(?:,|$)', 1) AS f FROM orders_l WHERE line_no > 1 AND length(line) > 0
), orders_text AS (
  SELECT d.file, d.line_no,
         NULLIF(CASE WHEN length(f[list_position(h.hdr, 'order_id')]) >= 2 AND starts_with(f[list_position(h.hdr, 'order_id')], '"') AND ends_with(f[list_position(h.hdr, 'order_id')], '"') THEN replace(substring(f[list_position(h.hdr, 'order_id')], 2, length(f[list_position(h.hdr, 'order_id')]) - 2), '""', '"') ELSE f[list_position(h.hdr, 'order_id')] END, '') AS order_id,
         NULLIF(CASE WHEN length(f[list_position(h.hdr, 'customer_id')]) >= 2 AND starts_with(f[list_position(h.hdr, 'customer_id')], '"') AND ends_with(f[list_position(h.hdr, 'customer_id')], '"') THEN replace(substring(f[list_position(h.hdr, 'customer_id')], 2, length(f[list_position(h.hdr, 'customer_id')]) - 2), '""', '"') ELSE f[list_position(h.hdr, 'customer_id')] END, '') AS customer_id,
         NULLIF(CASE WHEN length(f[list_position(h.hdr, 'order_date')]) >= 2 AND starts_with(f[list_position(h.hdr, 'order_date')], '"') AND ends_with(f[list_position(h.hdr, 'order_date')], '"') THEN replace(substring(f[list_position(h.hdr, 'order_date')], 2, length(f[list_position(h.hdr, 'order_date')]) - 2), '""', '"') ELSE f[list_position(h.hdr, 'order_date')] END, '') AS order_date,
         NULLIF(CASE WHEN length(f[list_position(h.hdr, 'total_amount')]) >= 2 AND starts_with(f[list_position(h.hdr, 'total_amount')], '"') AND ends_with(f[list_position(h.hdr, 'total_amount')], '"') THEN replace(substring(f[list_position(h.hdr, 'total_amount')], 2, length(f[list_position(h.hdr, 'total_amount')]) - 2), '""', '"') ELSE f[list_position(h.hdr, 'total_amount')] END, '') AS total_amount
  FROM orders_d d LEFT JOIN orders_h h ON h.file = d.file
), orders_conv AS (
  SELECT file, line_no, CASE WHEN regexp_full_match(NULLIF(trim(order_id), ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(trim(order_id), '') AS BIGINT) END AS order_id, CASE WHEN regexp_full_match(NULLIF(trim(customer_id), ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(trim(customer_id), '') AS BIGINT) END AS customer_id, CASE WHEN regexp_full_match(NULLIF(trim(order_date), ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(TRY_STRPTIME(NULLIF(trim(order_date), ''), '%Y-%m-%d') AS DATE) END AS order_date, CASE WHEN regexp_full_match(NULLIF(trim(total_amount), ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(NULLIF(trim(total_amount), '') AS DOUBLE) END AS total_amount
  FROM orders_text
)
SELECT * FROM orders_conv
