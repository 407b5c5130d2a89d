WITH q_docs AS (SELECT * FROM catalog_docs QUALIFY row_number() OVER (PARTITION BY _id) = 1)
SELECT _id, name FROM q_docs WHERE contains(lower(name), 'gizmo')
