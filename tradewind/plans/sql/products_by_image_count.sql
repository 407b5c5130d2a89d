WITH q_docs AS (SELECT * FROM catalog_docs QUALIFY row_number() OVER (PARTITION BY _id) = 1)
SELECT _id, name, CAST(len(images) AS INTEGER) AS total_images
FROM q_docs WHERE len(images) > 2
