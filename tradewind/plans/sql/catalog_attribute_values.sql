WITH q_docs AS (
    SELECT DISTINCT _id, attributes FROM catalog_docs
    WHERE CASE WHEN json_valid(attributes) THEN json_type(attributes) = 'OBJECT' ELSE false END
),
q_values AS (
    SELECT _id, attribute_key, json_extract(attributes, '$."' || attribute_key || '"') AS v
    FROM (SELECT _id, attributes, unnest(json_keys(attributes)) AS attribute_key FROM q_docs) k
),
q_typed AS (
    SELECT *, CASE json_type(v) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                                WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS value_type
    FROM q_values
)
SELECT _id, attribute_key, value_type, CASE WHEN value_type IN ('string', 'boolean') THEN v ->> '$' END AS text_value,
       CASE WHEN value_type = 'number' THEN CAST(v AS DOUBLE) END AS number_value, CAST(v AS VARCHAR) AS json_value
FROM q_typed
