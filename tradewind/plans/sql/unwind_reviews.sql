WITH q_docs AS (SELECT * FROM catalog_docs QUALIFY row_number() OVER (PARTITION BY _id) = 1)
SELECT d._id, d.product_id, d.name, d.category, r._id AS review_doc_id, r.score
FROM q_docs d JOIN review_docs r ON r.product_id = d.product_id
