WITH q_docs AS (SELECT DISTINCT _id, name, description FROM catalog_docs),
q_terms AS (
    SELECT _id, unnest(list_concat(
        regexp_extract_all(strip_accents(lower(coalesce(name, ''))), '[\p{L}\p{N}]+'),
        regexp_extract_all(strip_accents(lower(coalesce(description, ''))), '[\p{L}\p{N}]+'))) AS term
    FROM q_docs
)
SELECT DISTINCT term, _id FROM q_terms
WHERE term NOT IN ('a', 'an', 'and', 'are', 'as', 'at', 'be', 'by', 'for', 'from', 'in', 'is', 'it', 'of', 'on',
                   'or', 'the', 'to', 'with')
