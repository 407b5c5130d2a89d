-- uses: warehouse
q_monthly AS (
    SELECT p.category_name, date_trunc('month', o.purchase_timestamp) AS month, sum(i.price) AS total_revenue
    FROM w_order_items i
    JOIN w_orders o USING (order_id)
    JOIN w_products p USING (product_id)
    WHERE p.category_name IS NOT NULL
    GROUP BY 1, 2
)
SELECT category_name, CAST(sum(total_revenue) AS DECIMAL(30, 2)) AS revenue
FROM q_monthly
WHERE month >= date_trunc('quarter', TIMESTAMP '2018-10-17 00:00:00') - INTERVAL 3 MONTH
GROUP BY category_name
ORDER BY revenue DESC, category_name
LIMIT 5
