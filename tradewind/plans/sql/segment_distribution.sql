-- uses: warehouse
q_segments AS (
    SELECT c.customer_id,
           count(DISTINCT o.order_id) AS order_count,
           sum(i.price) AS lifetime_value
    FROM w_customers c
    JOIN w_orders o USING (customer_id)
    JOIN w_order_items i USING (order_id)
    GROUP BY c.customer_id
)
SELECT CASE WHEN order_count >= 10 THEN 'VIP' WHEN order_count >= 3 THEN 'Recurrente' ELSE 'Nuevo' END AS segment,
       count(*) AS total_customers,
       CAST(avg(lifetime_value) AS DOUBLE) AS avg_ltv,
       CAST(avg(order_count) AS DOUBLE) AS avg_orders
FROM q_segments
GROUP BY 1
ORDER BY avg_ltv DESC
