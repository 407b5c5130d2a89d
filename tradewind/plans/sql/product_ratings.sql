WITH q_docs AS (SELECT * FROM catalog_docs QUALIFY row_number() OVER (PARTITION BY _id) = 1),
q_match AS (
    SELECT * FROM q_docs
    WHERE category IS DISTINCT FROM 'cool_stuff' AND created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
),
q_pairs AS (
    SELECT d._id, d.product_id, d.name, d.category, r.score
    FROM q_match d JOIN review_docs r ON r.product_id = d.product_id
),
q_stats AS (
    SELECT product_id, arg_min(name, _id) AS product_name, arg_min(category, _id) AS category,
           CAST(avg(score) AS DOUBLE) AS avg_score, count(*) AS total_reviews
    FROM q_pairs GROUP BY product_id
)
SELECT product_id, product_name, category, avg_score,
       round_even(avg_score, 2) AS score_rounded,
       total_reviews,
       CASE WHEN avg_score >= 4.5 THEN 'Altamente Recomendado'
            WHEN avg_score >= 3.5 THEN 'Recomendado'
            ELSE 'Neutral/Bajo' END AS recommendation_level
FROM q_stats
ORDER BY avg_score DESC NULLS LAST, product_id
