-- uses: warehouse
q_customers AS (
    SELECT c.customer_id, max(o.purchase_timestamp) AS recency, count(DISTINCT o.order_id) AS frequency, sum(i.price) AS monetary
    FROM w_customers c JOIN w_orders o USING (customer_id) JOIN w_order_items i USING (order_id)
    GROUP BY c.customer_id
)
SELECT customer_id,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM q_customers
