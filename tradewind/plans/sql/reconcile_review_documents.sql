-- uses: warehouse
q_expected AS (
    SELECT DISTINCT r.review_id, i.product_id, r.order_id, r.score, r.comment_title, r.comment_message
    FROM w_reviews r JOIN w_order_items i USING (order_id)
),
q_problems AS (
    SELECT coalesce(e.review_id, s.review_id) AS review_id, coalesce(e.product_id, s.product_id) AS product_id,
           count(s._id) AS stored_documents,
           CASE WHEN count(s._id) = 0 THEN 'missing'
                WHEN count(e.review_id) = 0 THEN 'unexpected'
                WHEN count(s._id) > 1 THEN 'repeated'
                WHEN bool_or(e.order_id IS DISTINCT FROM s.order_id OR e.score IS DISTINCT FROM s.score
                             OR e.comment_title IS DISTINCT FROM s.comment.title
                             OR e.comment_message IS DISTINCT FROM s.comment.message) THEN 'outdated' END AS problem
    FROM q_expected e
    FULL JOIN synced_review_docs s ON e.review_id = s.review_id AND e.product_id = s.product_id
    GROUP BY 1, 2
)
SELECT review_id, product_id, stored_documents, problem
FROM q_problems
WHERE problem IS NOT NULL
