-- uses: warehouse
q_monthly AS (
    SELECT p.category_name, date_trunc('month', o.purchase_timestamp) AS month
    FROM w_order_items i JOIN w_orders o USING (order_id) JOIN w_products p USING (product_id)
    WHERE p.category_name IS NOT NULL
    GROUP BY 1, 2
),
q_segments AS (
    SELECT DISTINCT o.customer_id
    FROM w_customers c JOIN w_orders o USING (customer_id) JOIN w_order_items i USING (order_id)
)
SELECT 'compact_orders' AS task, (SELECT count(*) FROM w_orders) AS row_count
UNION ALL SELECT 'compact_order_items', (SELECT count(*) FROM w_order_items)
UNION ALL SELECT 'refresh_sales_by_category_monthly', (SELECT count(*) FROM q_monthly)
UNION ALL SELECT 'refresh_customer_segments', (SELECT count(*) FROM q_segments)
