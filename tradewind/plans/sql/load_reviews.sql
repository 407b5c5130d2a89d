-- uses: warehouse
SELECT id, review_id, order_id, score, comment_title, comment_message, creation_date FROM w_reviews
