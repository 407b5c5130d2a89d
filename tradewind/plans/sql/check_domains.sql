SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, 'score_range' AS rule, src_line FROM order_reviews
    WHERE review_score IS NOT NULL AND review_score <> '' AND trim(review_score) NOT IN ('1', '2', '3', '4', '5')
UNION ALL SELECT 'shop_orders', 'order_purchase_timestamp', 'bad_timestamp', src_line FROM shop_orders
    WHERE order_purchase_timestamp IS NOT NULL AND order_purchase_timestamp <> '' AND (CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END) IS NULL
UNION ALL SELECT 'shop_orders', 'order_approved_at', 'bad_timestamp', src_line FROM shop_orders
    WHERE order_approved_at IS NOT NULL AND order_approved_at <> '' AND (CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END) IS NULL
UNION ALL SELECT 'shop_orders', 'order_delivered_carrier_date', 'bad_timestamp', src_line FROM shop_orders
    WHERE order_delivered_carrier_date IS NOT NULL AND order_delivered_carrier_date <> '' AND (CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END) IS NULL
UNION ALL SELECT 'shop_orders', 'order_delivered_customer_date', 'bad_timestamp', src_line FROM shop_orders
    WHERE order_delivered_customer_date IS NOT NULL AND order_delivered_customer_date <> '' AND (CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END) IS NULL
UNION ALL SELECT 'shop_orders', 'order_estimated_delivery_date', 'bad_timestamp', src_line FROM shop_orders
    WHERE order_estimated_delivery_date IS NOT NULL AND order_estimated_delivery_date <> '' AND (CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END) IS NULL
UNION ALL SELECT 'order_reviews', 'review_creation_date', 'bad_timestamp', src_line FROM order_reviews
    WHERE review_creation_date IS NOT NULL AND review_creation_date <> '' AND (CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END) IS NULL
UNION ALL SELECT 'shop_orders', 'order_status', 'too_long', src_line FROM shop_orders WHERE order_status IS NOT NULL AND order_status <> '' AND length(order_status) > 30
UNION ALL SELECT 'geolocation', 'geolocation_city', 'too_long', src_line FROM geolocation WHERE geolocation_city IS NOT NULL AND geolocation_city <> '' AND length(geolocation_city) > 100
UNION ALL SELECT 'geolocation', 'geolocation_state', 'too_long', src_line FROM geolocation WHERE geolocation_state IS NOT NULL AND geolocation_state <> '' AND length(geolocation_state) > 5
