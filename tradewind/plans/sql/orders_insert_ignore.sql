-- uses: warehouse
q_early_first AS (
    SELECT *, (CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END) AS purchase_timestamp
    FROM shop_orders WHERE exported_at < TIMESTAMPTZ '2018-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY src_line) = 1
),
q_stored AS (
    SELECT order_id FROM q_early_first
    WHERE purchase_timestamp IS NOT NULL AND customer_id IN (SELECT customer_id FROM customers)
),
q_all AS (
    SELECT s.*, (CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END) AS purchase_timestamp,
           (CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END) AS approved_at,
           (CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END) AS delivered_carrier_date,
           (CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END) AS delivered_customer_date,
           (CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END) AS estimated_delivery_date
    FROM shop_orders s
),
q_stored_rows AS (
    SELECT a.* FROM q_all a JOIN q_early_first f ON f.src_line = a.src_line
    WHERE a.order_id IN (SELECT order_id FROM q_stored)
),
q_new_rows AS (
    SELECT * FROM q_all
    WHERE exported_at >= TIMESTAMPTZ '2018-01-01 00:00:00+00'
      AND purchase_timestamp IS NOT NULL
      AND customer_id IN (SELECT customer_id FROM customers)
      AND order_id NOT IN (SELECT order_id FROM q_stored)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY src_line) = 1
)
SELECT order_id, customer_id, substr(order_status, 1, 30) AS order_status, purchase_timestamp, approved_at,
       delivered_carrier_date, delivered_customer_date, estimated_delivery_date, purchase_timestamp AS update_at
FROM (SELECT * FROM q_stored_rows UNION ALL SELECT * FROM q_new_rows) r
