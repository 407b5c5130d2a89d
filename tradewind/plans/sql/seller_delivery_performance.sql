-- uses: warehouse
q_lines AS (
    SELECT s.geo_state AS seller_state,
           CASE WHEN o.delivered_customer_date > o.estimated_delivery_date THEN 1 ELSE 0 END AS late
    FROM w_orders o
    JOIN w_order_items i USING (order_id)
    JOIN w_sellers s USING (seller_id)
    WHERE o.delivered_customer_date IS NOT NULL AND o.estimated_delivery_date IS NOT NULL
      AND s.zip_code_prefix IS NOT NULL
),
q_sums AS (
    SELECT seller_state, count(*) AS delivered_lines, CAST(sum(late) AS BIGINT) AS late_lines
    FROM q_lines GROUP BY seller_state
)
SELECT seller_state, delivered_lines, late_lines,
       CAST(((2 * CAST(late_lines AS HUGEINT) * 10000 + delivered_lines) // (2 * delivered_lines)) / 10000
            AS DECIMAL(5, 4)) AS late_share
FROM q_sums
ORDER BY late_share DESC, seller_state
