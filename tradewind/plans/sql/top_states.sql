WITH q_states AS (
    SELECT 'customers' AS table_name, customer_state AS state FROM customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY src_line) = 1
    UNION ALL
    SELECT 'sellers', seller_state FROM sellers
    QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY src_line) = 1
),
q_counts AS (
    SELECT table_name, state, count(*) AS rows FROM q_states WHERE state IS NOT NULL GROUP BY 1, 2
)
SELECT table_name, state, rows,
       CAST(row_number() OVER (PARTITION BY table_name ORDER BY rows DESC, state) AS INTEGER) AS rank
FROM q_counts
QUALIFY rank <= 10
