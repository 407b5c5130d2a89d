WITH q_docs AS (SELECT * FROM catalog_docs QUALIFY row_number() OVER (PARTITION BY _id) = 1),
q_text AS (
    SELECT _id, name,
           CASE WHEN json_type(attributes, '$.ram_gb') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
                THEN json_extract_string(attributes, '$.ram_gb') END AS t
    FROM q_docs
    WHERE json_valid(attributes) AND json_type(attributes) = 'OBJECT'
)
SELECT _id, name, CAST(t AS INTEGER) AS ram_gb
FROM q_text
WHERE regexp_full_match(t, '[+-]?[0-9]+') AND CAST(t AS INTEGER) >= 8
ORDER BY ram_gb DESC, _id
