-- uses: warehouse
q_named AS (
    SELECT CASE
               WHEN purchase_timestamp >= TIMESTAMP '2016-01-01' AND purchase_timestamp < TIMESTAMP '2018-01-01' THEN 'orders_2016_2017'
               WHEN purchase_timestamp >= TIMESTAMP '2018-01-01' AND purchase_timestamp < TIMESTAMP '2019-01-01' THEN 'orders_2018'
               WHEN purchase_timestamp >= TIMESTAMP '2026-01-01' AND purchase_timestamp < TIMESTAMP '2027-01-01' THEN 'orders_2026'
               ELSE 'orders_default' END AS partition_name
    FROM w_orders
),
q_parts AS (
    SELECT * FROM (VALUES ('orders_2016_2017'), ('orders_2018'), ('orders_2026'), ('orders_default')) v(partition_name)
)
SELECT p.partition_name, count(n.partition_name) AS rows
FROM q_parts p LEFT JOIN q_named n USING (partition_name)
GROUP BY p.partition_name
