-- Top-level fields of JSON object values that the topic does not declare.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM change_records
  WHERE value IS NOT NULL AND topic IN ('business.public.customers', 'business.public.products',
                                        'business.public.orders', 'business.public.order_items')
), o AS (
  SELECT topic, "partition", "offset", CAST(decode(value) AS JSON) AS j FROM r
  WHERE json_valid(decode(value)) AND json_type(CAST(decode(value) AS JSON)) = 'OBJECT'
), k AS (
  SELECT DISTINCT topic, "partition", "offset", unnest(json_keys(j)) AS field_name FROM o
), d AS (SELECT 'business.public.customers' AS topic, 'customer_id' AS field_name UNION ALL SELECT 'business.public.customers' AS topic, 'name' AS field_name UNION ALL SELECT 'business.public.customers' AS topic, 'email' AS field_name UNION ALL SELECT 'business.public.customers' AS topic, 'registration_date' AS field_name UNION ALL SELECT 'business.public.products' AS topic, 'product_id' AS field_name UNION ALL SELECT 'business.public.products' AS topic, 'name' AS field_name UNION ALL SELECT 'business.public.products' AS topic, 'category' AS field_name UNION ALL SELECT 'business.public.products' AS topic, 'price' AS field_name UNION ALL SELECT 'business.public.products' AS topic, 'stock' AS field_name UNION ALL SELECT 'business.public.orders' AS topic, 'order_id' AS field_name UNION ALL SELECT 'business.public.orders' AS topic, 'customer_id' AS field_name UNION ALL SELECT 'business.public.orders' AS topic, 'order_date' AS field_name UNION ALL SELECT 'business.public.orders' AS topic, 'total_amount' AS field_name UNION ALL SELECT 'business.public.order_items' AS topic, 'id' AS field_name UNION ALL SELECT 'business.public.order_items' AS topic, 'order_id' AS field_name UNION ALL SELECT 'business.public.order_items' AS topic, 'product_id' AS field_name UNION ALL SELECT 'business.public.order_items' AS topic, 'quantity' AS field_name UNION ALL SELECT 'business.public.order_items' AS topic, 'price' AS field_name)
SELECT topic, field_name, count(*) AS records
FROM k
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.topic = k.topic AND d.field_name = k.field_name)
GROUP BY topic, field_name
