WITH q_docs AS (SELECT * FROM catalog_docs QUALIFY row_number() OVER (PARTITION BY _id) = 1)
SELECT _id, product_id, name, category, images, attributes, description, created_at, updated_at
FROM q_docs
WHERE category IS DISTINCT FROM 'cool_stuff' AND created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
