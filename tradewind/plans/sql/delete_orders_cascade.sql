-- uses: warehouse
q_doomed AS (
    SELECT order_id FROM w_orders
    WHERE purchase_timestamp < TIMESTAMP '2016-01-01' OR purchase_timestamp >= TIMESTAMP '2019-01-01'
)
SELECT 'orders' AS table_name, (SELECT count(*) FROM w_orders) AS rows_before,
       (SELECT count(*) FROM w_orders WHERE order_id NOT IN (SELECT order_id FROM q_doomed)) AS rows_after,
       CAST(0 AS BIGINT) AS rows_nulled
UNION ALL SELECT 'order_items', (SELECT count(*) FROM w_order_items),
       (SELECT count(*) FROM w_order_items WHERE order_id NOT IN (SELECT order_id FROM q_doomed)), 0
UNION ALL SELECT 'order_payments', (SELECT count(*) FROM w_order_payments),
       (SELECT count(*) FROM w_order_payments WHERE order_id NOT IN (SELECT order_id FROM q_doomed)), 0
UNION ALL SELECT 'reviews', (SELECT count(*) FROM w_reviews), (SELECT count(*) FROM w_reviews),
       (SELECT count(*) FROM w_reviews WHERE order_id IN (SELECT order_id FROM q_doomed))
