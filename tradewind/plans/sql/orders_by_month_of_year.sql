WITH q_first AS (
    SELECT CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM shop_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY src_line) = 1
)
SELECT CAST(month(ts) AS INTEGER) AS month, count(*) AS orders FROM q_first WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1
