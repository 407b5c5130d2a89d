-- uses: warehouse
SELECT date_trunc('month', purchase_timestamp) AS month, lower(trim(order_status)) AS status, count(*) AS orders
FROM w_orders
GROUP BY 1, 2
ORDER BY 1, 2
