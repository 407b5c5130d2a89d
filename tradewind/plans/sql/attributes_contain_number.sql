WITH q_docs AS (SELECT * FROM catalog_docs QUALIFY row_number() OVER (PARTITION BY _id) = 1)
SELECT _id, name, json_extract_string(attributes, '$.weight_g') AS weight_g
FROM q_docs
WHERE json_valid(attributes) AND json_type(attributes) = 'OBJECT'
  AND json_type(attributes, '$.photos_qty') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  AND CAST(json_extract(attributes, '$.photos_qty') AS DOUBLE) = 4
