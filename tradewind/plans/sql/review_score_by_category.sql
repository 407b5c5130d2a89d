-- uses: warehouse
q_joined AS (
    SELECT p.category_name, r.score
    FROM w_reviews r
    JOIN w_order_items i USING (order_id)
    JOIN w_products p USING (product_id)
    WHERE p.category_name IS NOT NULL
),
q_sums AS (
    SELECT category_name, CAST(sum(score) AS HUGEINT) AS total, CAST(count(*) AS HUGEINT) AS den
    FROM q_joined GROUP BY category_name
)
SELECT category_name AS category,
       CAST(((2 * total * 100 + den) // (2 * den)) / 100 AS DECIMAL(3, 2)) AS avg_score,
       CAST(den AS BIGINT) AS total_reviews
FROM q_sums
ORDER BY avg_score DESC, category
