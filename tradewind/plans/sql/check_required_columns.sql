SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name,
       count_if(geolocation_zip_code_prefix IS NULL OR geolocation_zip_code_prefix = '') AS missing_rows FROM geolocation
UNION ALL SELECT 'geolocation', 'geolocation_lat', count_if(geolocation_lat IS NULL OR isnan(geolocation_lat)) FROM geolocation
UNION ALL SELECT 'geolocation', 'geolocation_lng', count_if(geolocation_lng IS NULL OR isnan(geolocation_lng)) FROM geolocation
UNION ALL SELECT 'geolocation', 'geolocation_city', count_if(geolocation_city IS NULL OR geolocation_city = '') FROM geolocation
UNION ALL SELECT 'geolocation', 'geolocation_state', count_if(geolocation_state IS NULL OR geolocation_state = '') FROM geolocation
UNION ALL SELECT 'customers', 'customer_id', count_if(customer_id IS NULL OR customer_id = '') FROM customers
UNION ALL SELECT 'sellers', 'seller_id', count_if(seller_id IS NULL OR seller_id = '') FROM sellers
UNION ALL SELECT 'products', 'product_id', count_if(product_id IS NULL OR product_id = '') FROM products
UNION ALL SELECT 'shop_orders', 'order_id', count_if(order_id IS NULL OR order_id = '') FROM shop_orders
UNION ALL SELECT 'shop_orders', 'customer_id', count_if(customer_id IS NULL OR customer_id = '') FROM shop_orders
UNION ALL SELECT 'shop_orders', 'order_status', count_if(order_status IS NULL OR order_status = '') FROM shop_orders
UNION ALL SELECT 'shop_orders', 'order_purchase_timestamp',
       count_if(order_purchase_timestamp IS NULL OR order_purchase_timestamp = '') FROM shop_orders
UNION ALL SELECT 'order_items', 'order_id', count_if(order_id IS NULL OR order_id = '') FROM order_items
UNION ALL SELECT 'order_items', 'order_item_id', count_if(order_item_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'product_id', count_if(product_id IS NULL OR product_id = '') FROM order_items
UNION ALL SELECT 'order_items', 'seller_id', count_if(seller_id IS NULL OR seller_id = '') FROM order_items
UNION ALL SELECT 'order_items', 'price', count_if(price IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'freight_value', count_if(freight_value IS NULL) FROM order_items
UNION ALL SELECT 'order_payments', 'order_id', count_if(order_id IS NULL OR order_id = '') FROM order_payments
UNION ALL SELECT 'order_payments', 'payment_type', count_if(payment_type IS NULL OR payment_type = '') FROM order_payments
UNION ALL SELECT 'order_payments', 'payment_installments', count_if(payment_installments IS NULL) FROM order_payments
UNION ALL SELECT 'order_payments', 'payment_value', count_if(payment_value IS NULL) FROM order_payments
UNION ALL SELECT 'order_reviews', 'review_id', count_if(review_id IS NULL OR review_id = '') FROM order_reviews
UNION ALL SELECT 'order_reviews', 'review_score', count_if(review_score IS NULL OR review_score = '') FROM order_reviews
UNION ALL SELECT 'order_reviews', 'review_creation_date',
       count_if(review_creation_date IS NULL OR review_creation_date = '') FROM order_reviews
