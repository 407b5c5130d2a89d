-- uses: warehouse
q_times AS (
    SELECT order_id, customer_id, src_line, exported_at, exported_at < TIMESTAMPTZ '2018-10-01 00:00:00+00' AS early,
           (CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END) AS purchase_timestamp
    FROM shop_orders
),
q_stored AS (
    SELECT order_id, purchase_timestamp, false AS added
    FROM (SELECT * FROM q_times WHERE early QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY src_line) = 1) f
    WHERE purchase_timestamp IS NOT NULL AND customer_id IN (SELECT customer_id FROM customers)
),
q_orders AS (
    SELECT * FROM q_stored
    UNION ALL
    (SELECT order_id, purchase_timestamp, true FROM q_times
     WHERE NOT early AND purchase_timestamp IS NOT NULL AND customer_id IN (SELECT customer_id FROM customers)
       AND order_id NOT IN (SELECT order_id FROM q_stored)
     QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY src_line) = 1)
),
q_lines AS (
    SELECT * FROM (SELECT * FROM order_items QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY src_line) = 1) i
    WHERE product_id IN (SELECT product_id FROM products) AND seller_id IN (SELECT seller_id FROM sellers) AND price IS NOT NULL
)
SELECT p.category_name, date_trunc('month', o.purchase_timestamp) AS month, count(DISTINCT i.order_id) AS total_orders,
       CAST(sum(i.price) AS DECIMAL(20, 2)) AS total_revenue, CAST(sum(i.freight_value) AS DECIMAL(20, 2)) AS total_freight,
       date_trunc('month', o.purchase_timestamp) IN (SELECT date_trunc('month', purchase_timestamp) FROM q_orders WHERE added) AS refreshed
FROM q_lines i JOIN q_orders o USING (order_id) JOIN w_products p USING (product_id)
WHERE p.category_name IS NOT NULL
GROUP BY 1, 2
