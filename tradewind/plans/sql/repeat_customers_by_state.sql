-- uses: warehouse
q_accounts AS (
    SELECT customer_id, customer_unique_id, customer_state, src_line FROM customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY src_line) = 1
),
q_persons AS (
    SELECT a.customer_unique_id, count(o.order_id) AS orders,
           arg_min(a.customer_state, a.src_line) FILTER (WHERE a.customer_state IS NOT NULL) AS state
    FROM q_accounts a
    LEFT JOIN w_orders o USING (customer_id)
    GROUP BY a.customer_unique_id
)
SELECT state, count(*) AS persons, count(*) FILTER (WHERE orders >= 2) AS repeat_persons,
       count(*) FILTER (WHERE orders >= 2) / count(*) AS repeat_share
FROM q_persons
GROUP BY state
