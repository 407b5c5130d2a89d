WITH q_first AS (
    SELECT * FROM order_reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY src_line) = 1
)
SELECT review_id, order_id, review_comment_message
FROM q_first WHERE contains(lower(review_comment_message), 'atras')
