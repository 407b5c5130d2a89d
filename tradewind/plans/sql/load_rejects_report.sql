-- uses: warehouse
q_geo AS (
    SELECT *, geolocation_lat IS NULL OR geolocation_lng IS NULL OR isnan(geolocation_lat) OR isnan(geolocation_lng) AS bad
    FROM geolocation
),
q_order_reasons AS (
    SELECT CASE WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'missing_parent'
                WHEN purchase_timestamp IS NULL THEN 'invalid' END AS reason
    FROM w_order_first
),
q_item_first AS (
    SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY src_line) = 1
),
q_item_reasons AS (
    SELECT CASE WHEN order_id NOT IN (SELECT order_id FROM w_orders)
                  OR product_id NOT IN (SELECT product_id FROM products)
                  OR seller_id NOT IN (SELECT seller_id FROM sellers) THEN 'missing_parent'
                WHEN price IS NULL THEN 'invalid' END AS reason
    FROM q_item_first
),
q_pay_first AS (
    SELECT * FROM order_payments QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY src_line) = 1
),
q_review_kept AS (SELECT * FROM order_reviews WHERE order_id IN (SELECT order_id FROM w_orders)),
q_review_first AS (
    SELECT * FROM q_review_kept QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY src_line) = 1
),
q_counts AS (
    SELECT 'geolocation' AS table_name, 'invalid' AS reason, count_if(bad) AS rows FROM q_geo
    UNION ALL SELECT 'geolocation', 'duplicate', count_if(NOT bad) - (SELECT count(*) FROM w_geolocations) FROM q_geo
    UNION ALL SELECT 'customers', 'duplicate', (SELECT count(*) FROM customers) - (SELECT count(DISTINCT customer_id) FROM customers)
    UNION ALL SELECT 'sellers', 'duplicate', (SELECT count(*) FROM sellers) - (SELECT count(DISTINCT seller_id) FROM sellers)
    UNION ALL SELECT 'products', 'duplicate', (SELECT count(*) FROM products) - (SELECT count(DISTINCT product_id) FROM products)
    UNION ALL SELECT 'shop_orders', 'duplicate', (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM w_order_first)
    UNION ALL SELECT 'shop_orders', reason, count(*) FROM q_order_reasons WHERE reason IS NOT NULL GROUP BY reason
    UNION ALL SELECT 'order_items', 'duplicate', (SELECT count(*) FROM order_items) - (SELECT count(*) FROM q_item_first)
    UNION ALL SELECT 'order_items', reason, count(*) FROM q_item_reasons WHERE reason IS NOT NULL GROUP BY reason
    UNION ALL SELECT 'order_payments', 'duplicate', (SELECT count(*) FROM order_payments) - (SELECT count(*) FROM q_pay_first)
    UNION ALL SELECT 'order_payments', 'missing_parent',
        (SELECT count(*) FROM q_pay_first WHERE order_id NOT IN (SELECT order_id FROM w_orders))
    UNION ALL SELECT 'order_reviews', 'missing_parent', (SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM q_review_kept)
    UNION ALL SELECT 'order_reviews', 'duplicate', (SELECT count(*) FROM q_review_kept) - (SELECT count(*) FROM q_review_first)
    UNION ALL SELECT 'order_reviews', 'invalid',
        (SELECT count(*) FROM q_review_first WHERE trim(review_score) NOT IN ('1', '2', '3', '4', '5') OR review_score IS NULL)
)
SELECT table_name, reason, rows FROM q_counts WHERE rows > 0
