-- uses: warehouse
q_baskets AS (SELECT DISTINCT order_id, product_id FROM w_order_items),
q_held AS (SELECT product_id, count(*) AS n FROM q_baskets GROUP BY 1)
SELECT p.product_a, p.product_b, p.n AS orders_together, a.n AS orders_a, b.n AS orders_b,
       CAST(p.n * (SELECT count(DISTINCT order_id) FROM q_baskets) AS DOUBLE) / (a.n * b.n) AS lift
FROM (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n
    FROM q_baskets x JOIN q_baskets y ON x.order_id = y.order_id AND x.product_id < y.product_id
    GROUP BY 1, 2
) p
JOIN q_held a ON a.product_id = p.product_a
JOIN q_held b ON b.product_id = p.product_b
