-- uses: warehouse
q_first AS (SELECT order_id, min(src_line) AS first_line FROM shop_orders GROUP BY order_id),
q_changes AS (
    SELECT s.order_id, s.customer_id, substr(s.order_status, 1, 30) AS order_status, s.exported_at, s.src_line,
           (CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END) AS purchase_timestamp,
           (CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END) AS approved_at,
           (CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END) AS delivered_carrier_date,
           (CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END) AS delivered_customer_date,
           (CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END) AS estimated_delivery_date
    FROM shop_orders s JOIN q_first f ON f.order_id = s.order_id AND s.src_line <> f.first_line
),
q_latest AS (
    SELECT * FROM q_changes WHERE purchase_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC, src_line DESC) = 1
)
SELECT o.order_id,
       CASE WHEN c.order_id IS NULL THEN o.customer_id ELSE c.customer_id END AS customer_id,
       CASE WHEN c.order_id IS NULL THEN o.order_status ELSE c.order_status END AS order_status,
       CASE WHEN c.order_id IS NULL THEN o.purchase_timestamp ELSE c.purchase_timestamp END AS purchase_timestamp,
       CASE WHEN c.order_id IS NULL THEN o.approved_at ELSE c.approved_at END AS approved_at,
       CASE WHEN c.order_id IS NULL THEN o.delivered_carrier_date ELSE c.delivered_carrier_date END AS delivered_carrier_date,
       CASE WHEN c.order_id IS NULL THEN o.delivered_customer_date ELSE c.delivered_customer_date END AS delivered_customer_date,
       CASE WHEN c.order_id IS NULL THEN o.estimated_delivery_date ELSE c.estimated_delivery_date END AS estimated_delivery_date,
       CASE WHEN c.order_id IS NULL THEN o.update_at ELSE TIMESTAMP '2018-11-01 00:00:00' END AS update_at
FROM w_orders o LEFT JOIN q_latest c USING (order_id)
