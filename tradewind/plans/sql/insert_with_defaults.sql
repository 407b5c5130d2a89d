-- uses: warehouse
q_first AS (SELECT * FROM review_docs QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY _id) = 1)
SELECT id, review_id, order_id, score, comment_title, comment_message, creation_date FROM w_reviews
UNION ALL
SELECT (substr(md5(concat_ws(chr(31), 'review', review_id)), 1, 8) || '-' || substr(md5(concat_ws(chr(31), 'review', review_id)), 9, 4) || '-' || substr(md5(concat_ws(chr(31), 'review', review_id)), 13, 4) || '-' || substr(md5(concat_ws(chr(31), 'review', review_id)), 17, 4) || '-' || substr(md5(concat_ws(chr(31), 'review', review_id)), 21, 12)),
       review_id, order_id, score, substr(comment.title, 1, 200), comment.message, TIMESTAMP '2026-01-01 00:00:00'
FROM q_first
WHERE review_id NOT IN (SELECT review_id FROM w_reviews)
  AND order_id IN (SELECT order_id FROM w_orders)
  AND score BETWEEN 1 AND 5
