SELECT 'geolocation' AS table_name, (SELECT count(*) FROM geolocation) AS rows, 6 AS columns
UNION ALL SELECT 'category_translation', (SELECT count(*) FROM category_translation), 2
UNION ALL SELECT 'customers', (SELECT count(*) FROM customers), 5
UNION ALL SELECT 'sellers', (SELECT count(*) FROM sellers), 4
UNION ALL SELECT 'products', (SELECT count(*) FROM products), 8
UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), 10
UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), 7
UNION ALL SELECT 'order_payments', (SELECT count(*) FROM order_payments), 6
UNION ALL SELECT 'order_reviews', (SELECT count(*) FROM order_reviews), 7
UNION ALL SELECT 'catalog_docs', (SELECT count(*) FROM catalog_docs), 9
UNION ALL SELECT 'review_docs', (SELECT count(*) FROM review_docs), 7
