SELECT * FROM (
    SELECT 'geolocation' AS table_name, 'src_line' AS column_name, count_if(src_line IS NULL) AS null_rows FROM geolocation
    UNION ALL SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, count_if(geolocation_zip_code_prefix IS NULL) AS null_rows FROM geolocation
    UNION ALL SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, count_if(geolocation_lat IS NULL OR isnan(geolocation_lat)) AS null_rows FROM geolocation
    UNION ALL SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, count_if(geolocation_lng IS NULL OR isnan(geolocation_lng)) AS null_rows FROM geolocation
    UNION ALL SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, count_if(geolocation_city IS NULL) AS null_rows FROM geolocation
    UNION ALL SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, count_if(geolocation_state IS NULL) AS null_rows FROM geolocation
    UNION ALL SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, count_if(product_category_name IS NULL) AS null_rows FROM category_translation
    UNION ALL SELECT 'category_translation' AS table_name, 'product_category_name_english' AS column_name, count_if(product_category_name_english IS NULL) AS null_rows FROM category_translation
    UNION ALL SELECT 'customers' AS table_name, 'src_line' AS column_name, count_if(src_line IS NULL) AS null_rows FROM customers
    UNION ALL SELECT 'customers' AS table_name, 'customer_id' AS column_name, count_if(customer_id IS NULL) AS null_rows FROM customers
    UNION ALL SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, count_if(customer_unique_id IS NULL) AS null_rows FROM customers
    UNION ALL SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, count_if(customer_zip_code_prefix IS NULL) AS null_rows FROM customers
    UNION ALL SELECT 'customers' AS table_name, 'customer_state' AS column_name, count_if(customer_state IS NULL) AS null_rows FROM customers
    UNION ALL SELECT 'sellers' AS table_name, 'src_line' AS column_name, count_if(src_line IS NULL) AS null_rows FROM sellers
    UNION ALL SELECT 'sellers' AS table_name, 'seller_id' AS column_name, count_if(seller_id IS NULL) AS null_rows FROM sellers
    UNION ALL SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, count_if(seller_zip_code_prefix IS NULL) AS null_rows FROM sellers
    UNION ALL SELECT 'sellers' AS table_name, 'seller_state' AS column_name, count_if(seller_state IS NULL) AS null_rows FROM sellers
    UNION ALL SELECT 'products' AS table_name, 'src_line' AS column_name, count_if(src_line IS NULL) AS null_rows FROM products
    UNION ALL SELECT 'products' AS table_name, 'product_id' AS column_name, count_if(product_id IS NULL) AS null_rows FROM products
    UNION ALL SELECT 'products' AS table_name, 'product_category_name' AS column_name, count_if(product_category_name IS NULL) AS null_rows FROM products
    UNION ALL SELECT 'products' AS table_name, 'product_weight_g' AS column_name, count_if(product_weight_g IS NULL OR isnan(product_weight_g)) AS null_rows FROM products
    UNION ALL SELECT 'products' AS table_name, 'product_length_cm' AS column_name, count_if(product_length_cm IS NULL OR isnan(product_length_cm)) AS null_rows FROM products
    UNION ALL SELECT 'products' AS table_name, 'product_height_cm' AS column_name, count_if(product_height_cm IS NULL OR isnan(product_height_cm)) AS null_rows FROM products
    UNION ALL SELECT 'products' AS table_name, 'product_width_cm' AS column_name, count_if(product_width_cm IS NULL OR isnan(product_width_cm)) AS null_rows FROM products
    UNION ALL SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, count_if(product_photos_qty IS NULL OR isnan(product_photos_qty)) AS null_rows FROM products
    UNION ALL SELECT 'shop_orders' AS table_name, 'src_line' AS column_name, count_if(src_line IS NULL) AS null_rows FROM shop_orders
    UNION ALL SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count_if(order_id IS NULL) AS null_rows FROM shop_orders
    UNION ALL SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, count_if(customer_id IS NULL) AS null_rows FROM shop_orders
    UNION ALL SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, count_if(order_status IS NULL) AS null_rows FROM shop_orders
    UNION ALL SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, count_if(order_purchase_timestamp IS NULL) AS null_rows FROM shop_orders
    UNION ALL SELECT 'shop_orders' AS table_name, 'order_approved_at' AS column_name, count_if(order_approved_at IS NULL) AS null_rows FROM shop_orders
    UNION ALL SELECT 'shop_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, count_if(order_delivered_carrier_date IS NULL) AS null_rows FROM shop_orders
    UNION ALL SELECT 'shop_orders' AS table_name, 'order_delivered_customer_date' AS column_name, count_if(order_delivered_customer_date IS NULL) AS null_rows FROM shop_orders
    UNION ALL SELECT 'shop_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, count_if(order_estimated_delivery_date IS NULL) AS null_rows FROM shop_orders
    UNION ALL SELECT 'shop_orders' AS table_name, 'exported_at' AS column_name, count_if(exported_at IS NULL) AS null_rows FROM shop_orders
    UNION ALL SELECT 'order_items' AS table_name, 'src_line' AS column_name, count_if(src_line IS NULL) AS null_rows FROM order_items
    UNION ALL SELECT 'order_items' AS table_name, 'order_id' AS column_name, count_if(order_id IS NULL) AS null_rows FROM order_items
    UNION ALL SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, count_if(order_item_id IS NULL) AS null_rows FROM order_items
    UNION ALL SELECT 'order_items' AS table_name, 'product_id' AS column_name, count_if(product_id IS NULL) AS null_rows FROM order_items
    UNION ALL SELECT 'order_items' AS table_name, 'seller_id' AS column_name, count_if(seller_id IS NULL) AS null_rows FROM order_items
    UNION ALL SELECT 'order_items' AS table_name, 'price' AS column_name, count_if(price IS NULL) AS null_rows FROM order_items
    UNION ALL SELECT 'order_items' AS table_name, 'freight_value' AS column_name, count_if(freight_value IS NULL) AS null_rows FROM order_items
    UNION ALL SELECT 'order_payments' AS table_name, 'src_line' AS column_name, count_if(src_line IS NULL) AS null_rows FROM order_payments
    UNION ALL SELECT 'order_payments' AS table_name, 'order_id' AS column_name, count_if(order_id IS NULL) AS null_rows FROM order_payments
    UNION ALL SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, count_if(payment_sequential IS NULL) AS null_rows FROM order_payments
    UNION ALL SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, count_if(payment_type IS NULL) AS null_rows FROM order_payments
    UNION ALL SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, count_if(payment_installments IS NULL) AS null_rows FROM order_payments
    UNION ALL SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, count_if(payment_value IS NULL) AS null_rows FROM order_payments
    UNION ALL SELECT 'order_reviews' AS table_name, 'src_line' AS column_name, count_if(src_line IS NULL) AS null_rows FROM order_reviews
    UNION ALL SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, count_if(review_id IS NULL) AS null_rows FROM order_reviews
    UNION ALL SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, count_if(order_id IS NULL) AS null_rows FROM order_reviews
    UNION ALL SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, count_if(review_score IS NULL) AS null_rows FROM order_reviews
    UNION ALL SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, count_if(review_comment_title IS NULL) AS null_rows FROM order_reviews
    UNION ALL SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, count_if(review_comment_message IS NULL) AS null_rows FROM order_reviews
    UNION ALL SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, count_if(review_creation_date IS NULL) AS null_rows FROM order_reviews
    UNION ALL SELECT 'catalog_docs' AS table_name, '_id' AS column_name, count_if(_id IS NULL) AS null_rows FROM catalog_docs
    UNION ALL SELECT 'catalog_docs' AS table_name, 'product_id' AS column_name, count_if(product_id IS NULL) AS null_rows FROM catalog_docs
    UNION ALL SELECT 'catalog_docs' AS table_name, 'name' AS column_name, count_if(name IS NULL) AS null_rows FROM catalog_docs
    UNION ALL SELECT 'catalog_docs' AS table_name, 'category' AS column_name, count_if(category IS NULL) AS null_rows FROM catalog_docs
    UNION ALL SELECT 'catalog_docs' AS table_name, 'images' AS column_name, count_if(images IS NULL) AS null_rows FROM catalog_docs
    UNION ALL SELECT 'catalog_docs' AS table_name, 'attributes' AS column_name, count_if(attributes IS NULL) AS null_rows FROM catalog_docs
    UNION ALL SELECT 'catalog_docs' AS table_name, 'description' AS column_name, count_if(description IS NULL) AS null_rows FROM catalog_docs
    UNION ALL SELECT 'catalog_docs' AS table_name, 'created_at' AS column_name, count_if(created_at IS NULL) AS null_rows FROM catalog_docs
    UNION ALL SELECT 'catalog_docs' AS table_name, 'updated_at' AS column_name, count_if(updated_at IS NULL) AS null_rows FROM catalog_docs
    UNION ALL SELECT 'review_docs' AS table_name, '_id' AS column_name, count_if(_id IS NULL) AS null_rows FROM review_docs
    UNION ALL SELECT 'review_docs' AS table_name, 'review_id' AS column_name, count_if(review_id IS NULL) AS null_rows FROM review_docs
    UNION ALL SELECT 'review_docs' AS table_name, 'order_id' AS column_name, count_if(order_id IS NULL) AS null_rows FROM review_docs
    UNION ALL SELECT 'review_docs' AS table_name, 'product_id' AS column_name, count_if(product_id IS NULL) AS null_rows FROM review_docs
    UNION ALL SELECT 'review_docs' AS table_name, 'score' AS column_name, count_if(score IS NULL) AS null_rows FROM review_docs
    UNION ALL SELECT 'review_docs' AS table_name, 'comment' AS column_name, count_if(comment IS NULL) AS null_rows FROM review_docs
    UNION ALL SELECT 'review_docs' AS table_name, 'metadata' AS column_name, count_if(metadata IS NULL) AS null_rows FROM review_docs
) q WHERE null_rows > 0
