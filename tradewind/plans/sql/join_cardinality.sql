SELECT 'orders_customers' AS join_name, (SELECT count(*) FROM shop_orders) AS left_rows,
       (SELECT count(*) FROM shop_orders l LEFT JOIN customers r ON l.customer_id IS NOT DISTINCT FROM r.customer_id) AS result_rows
UNION ALL SELECT 'orders_items', (SELECT count(*) FROM shop_orders),
       (SELECT count(*) FROM shop_orders l LEFT JOIN order_items r ON l.order_id IS NOT DISTINCT FROM r.order_id)
UNION ALL SELECT 'orders_payments', (SELECT count(*) FROM shop_orders),
       (SELECT count(*) FROM shop_orders l LEFT JOIN order_payments r ON l.order_id IS NOT DISTINCT FROM r.order_id)
UNION ALL SELECT 'orders_reviews', (SELECT count(*) FROM shop_orders),
       (SELECT count(*) FROM shop_orders l LEFT JOIN order_reviews r ON l.order_id IS NOT DISTINCT FROM r.order_id)
UNION ALL SELECT 'items_products', (SELECT count(*) FROM order_items),
       (SELECT count(*) FROM order_items l LEFT JOIN products r ON l.product_id IS NOT DISTINCT FROM r.product_id)
