-- uses: warehouse
SELECT c.customer_id, c.name,
       count(DISTINCT o.order_id) AS order_count,
       max(o.purchase_timestamp) AS last_purchase,
       CAST(sum(i.price) AS DECIMAL(20, 2)) AS lifetime_value,
       CASE WHEN count(DISTINCT o.order_id) >= 10 THEN 'VIP'
            WHEN count(DISTINCT o.order_id) >= 3 THEN 'Recurrente'
            ELSE 'Nuevo' END AS segment
FROM w_customers c
JOIN w_orders o USING (customer_id)
JOIN w_order_items i USING (order_id)
GROUP BY c.customer_id, c.name
