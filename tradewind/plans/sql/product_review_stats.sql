WITH q_docs AS (SELECT * FROM catalog_docs QUALIFY row_number() OVER (PARTITION BY _id) = 1),
q_pairs AS (
    SELECT d._id, d.product_id, d.name, d.category, r.score
    FROM q_docs d JOIN review_docs r ON r.product_id = d.product_id
)
SELECT product_id,
       arg_min(name, _id) AS product_name,
       arg_min(category, _id) AS category,
       CAST(avg(score) AS DOUBLE) AS avg_score,
       count(*) AS total_reviews
FROM q_pairs GROUP BY product_id
