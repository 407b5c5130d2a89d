SELECT DISTINCT unnest(json_keys(attributes)) AS attribute_key
FROM catalog_docs
WHERE json_valid(attributes) AND json_type(attributes) = 'OBJECT'
ORDER BY attribute_key
