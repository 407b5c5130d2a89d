-- uses: warehouse
SELECT product_id, count(*) AS units, CAST(sum(price) AS DECIMAL(20, 2)) AS revenue
FROM w_order_items
GROUP BY product_id
