-- uses: warehouse
q_dated AS (
    SELECT r.score, epoch(r.creation_date) - epoch(o.delivered_customer_date) AS lag
    FROM w_reviews r
    JOIN w_orders o USING (order_id)
    JOIN (
        SELECT review_id, review_creation_date FROM order_reviews
        WHERE order_id IN (SELECT order_id FROM w_orders)
        QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY src_line) = 1
    ) raw USING (review_id)
    WHERE o.delivered_customer_date IS NOT NULL
      AND regexp_full_match(raw.review_creation_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(raw.review_creation_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT score, count(*) AS reviews, avg(lag / 86400.0) AS avg_lag_days
FROM q_dated
GROUP BY score
