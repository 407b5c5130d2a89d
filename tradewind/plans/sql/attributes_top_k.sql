WITH q_docs AS (SELECT * FROM catalog_docs QUALIFY row_number() OVER (PARTITION BY _id) = 1),
q_values AS (
    SELECT _id, name,
           CASE WHEN json_type(attributes, '$.weight_g') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                     THEN CAST(json_extract(attributes, '$.weight_g') AS DOUBLE)
                WHEN json_type(attributes, '$.weight_g') = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(attributes, '$.weight_g'),
                                           '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                     THEN CAST(trim(json_extract_string(attributes, '$.weight_g')) AS DOUBLE) END AS weight_g
    FROM q_docs
    WHERE json_valid(attributes) AND json_type(attributes) = 'OBJECT'
)
SELECT _id, name, weight_g FROM q_values WHERE weight_g > 1000 ORDER BY weight_g DESC, _id LIMIT 20
