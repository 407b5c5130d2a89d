-- uses: warehouse
SELECT CAST(year(purchase_timestamp) AS INTEGER) AS year, count(*) AS orders
FROM w_orders
WHERE purchase_timestamp >= TIMESTAMP '2017-01-01' AND purchase_timestamp < TIMESTAMP '2018-01-01'
GROUP BY 1
ORDER BY 1
