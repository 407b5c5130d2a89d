-- uses: warehouse
SELECT p.category_name,
       date_trunc('month', o.purchase_timestamp) AS month,
       count(DISTINCT i.order_id) AS total_orders,
       CAST(sum(i.price) AS DECIMAL(20, 2)) AS total_revenue,
       CAST(sum(i.freight_value) AS DECIMAL(20, 2)) AS total_freight
FROM w_order_items i
JOIN w_orders o USING (order_id)
JOIN w_products p USING (product_id)
WHERE p.category_name IS NOT NULL
GROUP BY 1, 2
