SELECT 'customers' AS table_name, customer_id AS key_value, count(*) AS occurrences FROM customers
    WHERE customer_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'sellers', seller_id, count(*) FROM sellers WHERE seller_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'products', product_id, count(*) FROM products WHERE product_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'shop_orders', order_id, count(*) FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'order_items', order_id || '|' || CAST(order_item_id AS VARCHAR), count(*) FROM order_items
    WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'order_payments', order_id || '|' || CAST(payment_sequential AS VARCHAR), count(*) FROM order_payments
    WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'order_reviews', review_id, count(*) FROM order_reviews WHERE review_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'category_translation', product_category_name, count(*) FROM category_translation
    WHERE product_category_name IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'catalog_docs', _id, count(*) FROM catalog_docs WHERE _id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'review_docs', _id, count(*) FROM review_docs WHERE _id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
