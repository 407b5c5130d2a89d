WITH
w_geo_valid AS (
    SELECT *,
           CASE WHEN length(trim(geolocation_zip_code_prefix)) < 5
                THEN lpad(trim(geolocation_zip_code_prefix), 5, '0')
                ELSE trim(geolocation_zip_code_prefix) END AS zip
    FROM geolocation
    WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
      AND NOT isnan(geolocation_lat) AND NOT isnan(geolocation_lng)
),
w_geo_first AS (
    SELECT zip, geolocation_lat, geolocation_lng FROM w_geo_valid
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY src_line) = 1
),
w_geo_city AS (
    SELECT zip, geolocation_city FROM w_geo_valid WHERE geolocation_city IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY src_line) = 1
),
w_geo_state AS (
    SELECT zip, geolocation_state FROM w_geo_valid WHERE geolocation_state IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zip ORDER BY src_line) = 1
),
w_geolocations AS (
    SELECT (substr(md5(concat_ws(chr(31), 'geolocation', f.zip)), 1, 8) || '-' || substr(md5(concat_ws(chr(31), 'geolocation', f.zip)), 9, 4) || '-' || substr(md5(concat_ws(chr(31), 'geolocation', f.zip)), 13, 4) || '-' || substr(md5(concat_ws(chr(31), 'geolocation', f.zip)), 17, 4) || '-' || substr(md5(concat_ws(chr(31), 'geolocation', f.zip)), 21, 12)) AS id,
           f.zip AS zip_code_prefix,
           CAST(f.geolocation_lat AS DECIMAL(9, 6)) AS lat,
           CAST(f.geolocation_lng AS DECIMAL(9, 6)) AS lng,
           substr(c.geolocation_city, 1, 100) AS city,
           substr(s.geolocation_state, 1, 5) AS state
    FROM w_geo_first f
    LEFT JOIN w_geo_city c USING (zip)
    LEFT JOIN w_geo_state s USING (zip)
),
w_customers AS (
    SELECT (substr(md5(concat_ws(chr(31), 'customer', c.customer_id)), 1, 8) || '-' || substr(md5(concat_ws(chr(31), 'customer', c.customer_id)), 9, 4) || '-' || substr(md5(concat_ws(chr(31), 'customer', c.customer_id)), 13, 4) || '-' || substr(md5(concat_ws(chr(31), 'customer', c.customer_id)), 17, 4) || '-' || substr(md5(concat_ws(chr(31), 'customer', c.customer_id)), 21, 12)) AS id,
           c.customer_id,
           g.id AS geolocation_id,
           'Customer_' || substr(c.customer_unique_id, 1, 8) AS name,
           g.zip_code_prefix,
           g.state AS geo_state, g.lat, g.lng
    FROM (
        SELECT *,
               CASE WHEN length(trim(customer_zip_code_prefix)) < 5
                    THEN lpad(trim(customer_zip_code_prefix), 5, '0')
                    ELSE trim(customer_zip_code_prefix) END AS zip
        FROM customers
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY src_line) = 1
    ) c
    LEFT JOIN w_geolocations g ON g.zip_code_prefix = c.zip
),
w_sellers AS (
    SELECT (substr(md5(concat_ws(chr(31), 'seller', s.seller_id)), 1, 8) || '-' || substr(md5(concat_ws(chr(31), 'seller', s.seller_id)), 9, 4) || '-' || substr(md5(concat_ws(chr(31), 'seller', s.seller_id)), 13, 4) || '-' || substr(md5(concat_ws(chr(31), 'seller', s.seller_id)), 17, 4) || '-' || substr(md5(concat_ws(chr(31), 'seller', s.seller_id)), 21, 12)) AS id,
           s.seller_id,
           g.id AS geolocation_id,
           'Seller_' || substr(s.seller_id, 1, 8) AS name,
           g.zip_code_prefix,
           g.state AS geo_state, g.lat, g.lng
    FROM (
        SELECT *,
               CASE WHEN length(trim(seller_zip_code_prefix)) < 5
                    THEN lpad(trim(seller_zip_code_prefix), 5, '0')
                    ELSE trim(seller_zip_code_prefix) END AS zip
        FROM sellers
        QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY src_line) = 1
    ) s
    LEFT JOIN w_geolocations g ON g.zip_code_prefix = s.zip
),
w_products AS (
    SELECT (substr(md5(concat_ws(chr(31), 'product', product_id)), 1, 8) || '-' || substr(md5(concat_ws(chr(31), 'product', product_id)), 9, 4) || '-' || substr(md5(concat_ws(chr(31), 'product', product_id)), 13, 4) || '-' || substr(md5(concat_ws(chr(31), 'product', product_id)), 17, 4) || '-' || substr(md5(concat_ws(chr(31), 'product', product_id)), 21, 12)) AS id,
           product_id,
           CASE WHEN product_category_name IS NOT NULL
                THEN (substr(md5(concat_ws(chr(31), 'category', product_category_name)), 1, 8) || '-' || substr(md5(concat_ws(chr(31), 'category', product_category_name)), 9, 4) || '-' || substr(md5(concat_ws(chr(31), 'category', product_category_name)), 13, 4) || '-' || substr(md5(concat_ws(chr(31), 'category', product_category_name)), 17, 4) || '-' || substr(md5(concat_ws(chr(31), 'category', product_category_name)), 21, 12)) END AS category_id,
           product_category_name AS category_name,
           'Product_' || substr(product_id, 1, 8) AS name
    FROM products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY src_line) = 1
),
w_order_first AS (
    SELECT *,
           CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchase_timestamp,
           CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS approved_at,
           CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS delivered_carrier_date,
           CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS delivered_customer_date,
           CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS estimated_delivery_date
    FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY src_line) = 1
),
w_orders AS (
    SELECT (substr(md5(concat_ws(chr(31), 'order', order_id)), 1, 8) || '-' || substr(md5(concat_ws(chr(31), 'order', order_id)), 9, 4) || '-' || substr(md5(concat_ws(chr(31), 'order', order_id)), 13, 4) || '-' || substr(md5(concat_ws(chr(31), 'order', order_id)), 17, 4) || '-' || substr(md5(concat_ws(chr(31), 'order', order_id)), 21, 12)) AS id,
           order_id, customer_id, substr(order_status, 1, 30) AS order_status,
           purchase_timestamp, approved_at, delivered_carrier_date, delivered_customer_date,
           estimated_delivery_date, purchase_timestamp AS update_at
    FROM w_order_first
    WHERE purchase_timestamp IS NOT NULL
      AND customer_id IN (SELECT customer_id FROM customers)
),
w_order_items AS (
    SELECT order_id, order_item_id AS item_sequence, product_id, seller_id, price, freight_value
    FROM (
        SELECT * FROM order_items
        QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY src_line) = 1
    ) i
    WHERE order_id IN (SELECT order_id FROM w_orders)
      AND product_id IN (SELECT product_id FROM products)
      AND seller_id IN (SELECT seller_id FROM sellers)
      AND price IS NOT NULL
),
w_order_payments AS (
    SELECT (substr(md5(concat_ws(chr(31), 'payment', order_id, CAST(payment_sequential AS VARCHAR))), 1, 8) || '-' || substr(md5(concat_ws(chr(31), 'payment', order_id, CAST(payment_sequential AS VARCHAR))), 9, 4) || '-' || substr(md5(concat_ws(chr(31), 'payment', order_id, CAST(payment_sequential AS VARCHAR))), 13, 4) || '-' || substr(md5(concat_ws(chr(31), 'payment', order_id, CAST(payment_sequential AS VARCHAR))), 17, 4) || '-' || substr(md5(concat_ws(chr(31), 'payment', order_id, CAST(payment_sequential AS VARCHAR))), 21, 12)) AS id,
           order_id, payment_sequential, substr(payment_type, 1, 30) AS payment_type,
           payment_installments, payment_value,
           TIMESTAMP '2018-11-01 00:00:00' AS update_at
    FROM (
        SELECT * FROM order_payments
        QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY src_line) = 1
    ) p
    WHERE order_id IN (SELECT order_id FROM w_orders)
),
w_reviews AS (
    SELECT (substr(md5(concat_ws(chr(31), 'review', review_id)), 1, 8) || '-' || substr(md5(concat_ws(chr(31), 'review', review_id)), 9, 4) || '-' || substr(md5(concat_ws(chr(31), 'review', review_id)), 13, 4) || '-' || substr(md5(concat_ws(chr(31), 'review', review_id)), 17, 4) || '-' || substr(md5(concat_ws(chr(31), 'review', review_id)), 21, 12)) AS id,
           review_id, order_id, CAST(trim(review_score) AS INTEGER) AS score,
           substr(review_comment_title, 1, 200) AS comment_title,
           review_comment_message AS comment_message,
           coalesce(CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END, TIMESTAMP '2018-11-01 00:00:00') AS creation_date
    FROM (
        SELECT * FROM order_reviews
        WHERE order_id IN (SELECT order_id FROM w_orders)
        QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY src_line) = 1
    ) r
    WHERE trim(review_score) IN ('1', '2', '3', '4', '5')
),
w_categories AS (
    SELECT (substr(md5(concat_ws(chr(31), 'category', name)), 1, 8) || '-' || substr(md5(concat_ws(chr(31), 'category', name)), 9, 4) || '-' || substr(md5(concat_ws(chr(31), 'category', name)), 13, 4) || '-' || substr(md5(concat_ws(chr(31), 'category', name)), 17, 4) || '-' || substr(md5(concat_ws(chr(31), 'category', name)), 21, 12)) AS id, substr(name, 1, 100) AS name
    FROM (
        SELECT product_category_name AS name FROM category_translation
        UNION SELECT product_category_name_english FROM category_translation
        UNION SELECT product_category_name FROM products
    ) n
    WHERE name IS NOT NULL
)
