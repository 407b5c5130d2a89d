WITH q_docs AS (SELECT * FROM catalog_docs QUALIFY row_number() OVER (PARTITION BY _id) = 1)
SELECT _id, name, CAST(json_extract(attributes, '$.sizes') AS VARCHAR) AS available_sizes
FROM q_docs
WHERE json_valid(attributes) AND json_type(attributes) = 'OBJECT' AND list_contains(json_keys(attributes), 'sizes')
