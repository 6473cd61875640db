-- Up to 100 products ranked by md5('42:' || product_id), ties by id.
SELECT product_id, name, category, price, stock
FROM shop_products
ORDER BY md5('42:' || CAST(product_id AS VARCHAR)), product_id
LIMIT 100
