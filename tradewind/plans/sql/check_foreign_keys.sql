SELECT 'shop_orders.customer_id->customers.customer_id' AS relation, customer_id AS missing_value, count(*) AS child_rows
    FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'order_items.order_id->shop_orders.order_id', order_id, count(*)
    FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'order_items.product_id->products.product_id', product_id, count(*)
    FROM order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'order_items.seller_id->sellers.seller_id', seller_id, count(*)
    FROM order_items WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'order_payments.order_id->shop_orders.order_id', order_id, count(*)
    FROM order_payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'order_reviews.order_id->shop_orders.order_id', order_id, count(*)
    FROM order_reviews WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'customers.customer_zip_code_prefix->geolocation.geolocation_zip_code_prefix', z, count(*)
    FROM (SELECT CASE WHEN length(trim(customer_zip_code_prefix)) < 5 THEN lpad(trim(customer_zip_code_prefix), 5, '0') ELSE trim(customer_zip_code_prefix) END AS z
          FROM customers WHERE customer_zip_code_prefix IS NOT NULL)
    WHERE z NOT IN (SELECT CASE WHEN length(trim(geolocation_zip_code_prefix)) < 5 THEN lpad(trim(geolocation_zip_code_prefix), 5, '0') ELSE trim(geolocation_zip_code_prefix) END
                    FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'sellers.seller_zip_code_prefix->geolocation.geolocation_zip_code_prefix', z, count(*)
    FROM (SELECT CASE WHEN length(trim(seller_zip_code_prefix)) < 5 THEN lpad(trim(seller_zip_code_prefix), 5, '0') ELSE trim(seller_zip_code_prefix) END AS z
          FROM sellers WHERE seller_zip_code_prefix IS NOT NULL)
    WHERE z NOT IN (SELECT CASE WHEN length(trim(geolocation_zip_code_prefix)) < 5 THEN lpad(trim(geolocation_zip_code_prefix), 5, '0') ELSE trim(geolocation_zip_code_prefix) END
                    FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'products.product_category_name->category_translation.product_category_name', product_category_name, count(*)
    FROM products WHERE product_category_name IS NOT NULL
      AND product_category_name NOT IN (SELECT product_category_name FROM category_translation WHERE product_category_name IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'review_docs.product_id->catalog_docs.product_id', product_id, count(*)
    FROM review_docs WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM catalog_docs WHERE product_id IS NOT NULL) GROUP BY 2
