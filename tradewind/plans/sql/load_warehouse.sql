-- uses: warehouse
SELECT 'geolocations' AS table_name, (SELECT count(*) FROM w_geolocations) AS row_count
UNION ALL SELECT 'categories', (SELECT count(*) FROM w_categories)
UNION ALL SELECT 'customers', (SELECT count(*) FROM w_customers)
UNION ALL SELECT 'sellers', (SELECT count(*) FROM w_sellers)
UNION ALL SELECT 'products', (SELECT count(*) FROM w_products)
UNION ALL SELECT 'product_details', (SELECT count(*) FROM w_products)
UNION ALL SELECT 'orders', (SELECT count(*) FROM w_orders)
UNION ALL SELECT 'order_items', (SELECT count(*) FROM w_order_items)
UNION ALL SELECT 'order_payments', (SELECT count(*) FROM w_order_payments)
UNION ALL SELECT 'reviews', (SELECT count(*) FROM w_reviews)
