WITH q_docs AS (SELECT DISTINCT _id, name, description FROM catalog_docs),
q_tokens AS (
    SELECT _id, name,
           list_concat(regexp_extract_all(strip_accents(lower(coalesce(name, ''))), '[\p{L}\p{N}]+'),
                       regexp_extract_all(strip_accents(lower(coalesce(description, ''))), '[\p{L}\p{N}]+')) AS toks
    FROM q_docs
)
SELECT _id, name FROM q_tokens
WHERE list_has_any(toks, ['diseno', 'lamp'])
