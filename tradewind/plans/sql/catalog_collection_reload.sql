SELECT DISTINCT _id, product_id, name, category, images, attributes, description, created_at, updated_at
FROM catalog_docs
