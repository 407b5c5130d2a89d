WITH q_states AS (
    SELECT order_id, exported_at, src_line, customer_id, substr(order_status, 1, 30) AS order_status,
           (CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END) AS purchase_timestamp,
           (CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END) AS approved_at,
           (CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END) AS delivered_carrier_date,
           (CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END) AS delivered_customer_date,
           (CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END) AS estimated_delivery_date
    FROM shop_orders WHERE customer_id IN (SELECT customer_id FROM customers)
),
q_starts AS (
    SELECT * FROM (SELECT *, row(customer_id, order_status, purchase_timestamp, approved_at, delivered_carrier_date, delivered_customer_date, estimated_delivery_date) AS state FROM q_states WHERE purchase_timestamp IS NOT NULL) s
    WINDOW w AS (PARTITION BY order_id ORDER BY exported_at, src_line)
    QUALIFY state IS DISTINCT FROM lag(state) OVER w
)
SELECT order_id, row_number() OVER w AS version, customer_id, order_status, purchase_timestamp, approved_at, delivered_carrier_date, delivered_customer_date, estimated_delivery_date,
       exported_at AS valid_from, lead(exported_at) OVER w AS valid_to
FROM q_starts
WINDOW w AS (PARTITION BY order_id ORDER BY exported_at, src_line)
