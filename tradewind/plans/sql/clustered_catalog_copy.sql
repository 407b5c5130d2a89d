WITH q_docs AS (SELECT DISTINCT * FROM catalog_docs)
SELECT _id, product_id, name, category, images, attributes, description, created_at, updated_at,
       CASE WHEN json_valid(attributes) AND json_type(attributes) = 'OBJECT'
                 AND json_type(attributes, '$.ram_gb') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                 AND CAST(json_extract(attributes, '$.ram_gb') AS DOUBLE)
                     = floor(CAST(json_extract(attributes, '$.ram_gb') AS DOUBLE))
            THEN CAST(json_extract(attributes, '$.ram_gb') AS DOUBLE)::INTEGER END AS ram_gb
FROM q_docs
