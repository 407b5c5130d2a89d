WITH q_docs AS (SELECT DISTINCT _id, product_id FROM catalog_docs),
q_lists AS (
    SELECT product_id,
           list_sort(list(struct_pack(_id := _id, review_id := review_id, order_id := order_id, score := score,
                                      comment := comment, metadata := metadata))) AS reviews_info
    FROM review_docs WHERE product_id IS NOT NULL
    GROUP BY product_id
)
SELECT d._id, d.product_id, coalesce(l.reviews_info, []) AS reviews_info
FROM q_docs d LEFT JOIN q_lists l ON l.product_id = d.product_id
