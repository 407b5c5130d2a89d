WITH q_docs AS (SELECT * FROM catalog_docs QUALIFY row_number() OVER (PARTITION BY _id) = 1)
SELECT _id, name,
       json_extract_string(attributes, '$.color') AS color,
       json_extract_string(attributes, '$.storage_gb') AS storage
FROM q_docs
WHERE json_valid(attributes) AND json_type(attributes) = 'OBJECT'
  AND json_type(attributes, '$."5g"') = 'BOOLEAN'
  AND CAST(json_extract(attributes, '$."5g"') AS BOOLEAN)
