WITH q_docs AS (SELECT * FROM catalog_docs QUALIFY row_number() OVER (PARTITION BY _id) = 1)
SELECT _id, name, category, created_at
FROM q_docs
WHERE category = 'house'
  AND json_valid(attributes) AND json_type(attributes) = 'OBJECT'
  AND json_type(attributes, '$.ram_gb') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  AND CAST(json_extract(attributes, '$.ram_gb') AS DOUBLE) = 16
