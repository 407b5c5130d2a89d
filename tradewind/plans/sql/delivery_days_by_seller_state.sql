-- uses: warehouse
q_lines AS (
    SELECT s.geo_state AS seller_state,
           CAST(epoch_us(o.delivered_customer_date) - epoch_us(o.purchase_timestamp) AS HUGEINT) AS micros
    FROM w_orders o
    JOIN w_order_items i USING (order_id)
    JOIN w_sellers s USING (seller_id)
    WHERE o.delivered_customer_date IS NOT NULL AND s.zip_code_prefix IS NOT NULL
),
q_sums AS (
    SELECT seller_state, sum(micros) AS total, CAST(count(*) AS HUGEINT) * 86400000000 AS den
    FROM q_lines GROUP BY seller_state
)
SELECT seller_state,
       CAST(sign(total) * ((2 * abs(total) * 10 + den) // (2 * den)) / 10 AS DECIMAL(6, 1)) AS avg_delivery_days
FROM q_sums
ORDER BY avg_delivery_days, seller_state
