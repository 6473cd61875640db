-- NOT NULL and maximum-length violations per column of the distinct converted rows.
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
),
products_l AS (
  SELECT file, line_no, line FROM csv_lines WHERE starts_with(file, 'products-')
), products_h AS (
  SELECT file, list_transform(regexp_extract_all(line, '("(?:[^"]|"")*"|[^,]*)(?:,|$)', 1), lambda x: NULLIF(CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END, '')) AS hdr FROM products_l WHERE line_no = 1
), products_d AS (
  SELECT file, line_no, regexp_extract_all(line, '("(?:[^"]|"")*"|[^,]*)(?:,|$)', 1) AS f FROM products_l WHERE line_no > 1 AND length(line) > 0
), products_text AS (
  SELECT d.file, d.line_no,
         NULLIF(CASE WHEN length(f[list_position(h.hdr, 'product_id')]) >= 2 AND starts_with(f[list_position(h.hdr, 'product_id')], '"') AND ends_with(f[list_position(h.hdr, 'product_id')], '"') THEN replace(substring(f[list_position(h.hdr, 'product_id')], 2, length(f[list_position(h.hdr, 'product_id')]) - 2), '""', '"') ELSE f[list_position(h.hdr, 'product_id')] END, '') AS product_id,
         NULLIF(CASE WHEN length(f[list_position(h.hdr, 'name')]) >= 2 AND starts_with(f[list_position(h.hdr, 'name')], '"') AND ends_with(f[list_position(h.hdr, 'name')], '"') THEN replace(substring(f[list_position(h.hdr, 'name')], 2, length(f[list_position(h.hdr, 'name')]) - 2), '""', '"') ELSE f[list_position(h.hdr, 'name')] END, '') AS name,
         NULLIF(CASE WHEN length(f[list_position(h.hdr, 'category')]) >= 2 AND starts_with(f[list_position(h.hdr, 'category')], '"') AND ends_with(f[list_position(h.hdr, 'category')], '"') THEN replace(substring(f[list_position(h.hdr, 'category')], 2, length(f[list_position(h.hdr, 'category')]) - 2), '""', '"') ELSE f[list_position(h.hdr, 'category')] END, '') AS category,
         NULLIF(CASE WHEN length(f[list_position(h.hdr, 'price')]) >= 2 AND starts_with(f[list_position(h.hdr, 'price')], '"') AND ends_with(f[list_position(h.hdr, 'price')], '"') THEN replace(substring(f[list_position(h.hdr, 'price')], 2, length(f[list_position(h.hdr, 'price')]) - 2), '""', '"') ELSE f[list_position(h.hdr, 'price')] END, '') AS price,
         NULLIF(CASE WHEN length(f[list_position(h.hdr, 'stock')]) >= 2 AND starts_with(f[list_position(h.hdr, 'stock')], '"') AND ends_with(f[list_position(h.hdr, 'stock')], '"') THEN replace(substring(f[list_position(h.hdr, 'stock')], 2, length(f[list_position(h.hdr, 'stock')]) - 2), '""', '"') ELSE f[list_position(h.hdr, 'stock')] END, '') AS stock
  FROM products_d d LEFT JOIN products_h h ON h.file = d.file
), products_conv AS (
  SELECT file, line_no, CASE WHEN regexp_full_match(NULLIF(trim(product_id), ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(trim(product_id), '') AS BIGINT) END AS product_id, NULLIF(trim(name), '') AS name, NULLIF(trim(category), '') AS category, CASE WHEN regexp_full_match(NULLIF(trim(price), ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(NULLIF(trim(price), '') AS DOUBLE) END AS price, CASE WHEN regexp_full_match(NULLIF(trim(stock), ''), '-?[0-9]+') THEN TRY_CAST(NULLIF(trim(stock), '') AS INTEGER) END AS stock
  FROM products_text
),
orders_l AS (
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
),
customers_dist AS (SELECT DISTINCT customer_id, name, email, registration_date FROM customers_conv),
products_dist AS (SELECT DISTINCT product_id, name, category, price, stock FROM products_conv),
orders_dist AS (SELECT DISTINCT order_id, customer_id, order_date, total_amount FROM orders_conv)
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM customers_dist
UNION ALL
SELECT 'customers' AS table_name, 'name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE name IS NULL) AS violations FROM customers_dist
UNION ALL
SELECT 'customers' AS table_name, 'email' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE email IS NULL) AS violations FROM customers_dist
UNION ALL
SELECT 'customers' AS table_name, 'registration_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE registration_date IS NULL) AS violations FROM customers_dist
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE product_id IS NULL) AS violations FROM products_dist
UNION ALL
SELECT 'products' AS table_name, 'name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE name IS NULL) AS violations FROM products_dist
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE category IS NULL) AS violations FROM products_dist
UNION ALL
SELECT 'products' AS table_name, 'price' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE price IS NULL) AS violations FROM products_dist
UNION ALL
SELECT 'products' AS table_name, 'stock' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE stock IS NULL) AS violations FROM products_dist
UNION ALL
SELECT 'orders' AS table_name, 'order_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM orders_dist
UNION ALL
SELECT 'orders' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM orders_dist
UNION ALL
SELECT 'orders' AS table_name, 'order_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE order_date IS NULL) AS violations FROM orders_dist
UNION ALL
SELECT 'orders' AS table_name, 'total_amount' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE total_amount IS NULL) AS violations FROM orders_dist
UNION ALL
SELECT 'customers' AS table_name, 'name' AS column_name, 'max_length' AS rule, count(*) FILTER (WHERE length(name) > 100) AS violations FROM customers_dist
UNION ALL
SELECT 'customers' AS table_name, 'email' AS column_name, 'max_length' AS rule, count(*) FILTER (WHERE length(email) > 100) AS violations FROM customers_dist
UNION ALL
SELECT 'products' AS table_name, 'name' AS column_name, 'max_length' AS rule, count(*) FILTER (WHERE length(name) > 100) AS violations FROM products_dist
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, 'max_length' AS rule, count(*) FILTER (WHERE length(category) > 50) AS violations FROM products_dist
