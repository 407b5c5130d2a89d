WITH q_docs AS (SELECT DISTINCT _id, name FROM catalog_docs),
q_words AS (
    SELECT _id, unnest(regexp_extract_all(lower(name), '[\p{L}\p{N}]+')) AS w FROM q_docs
),
q_grams AS (
    SELECT DISTINCT _id, substr('  ' || w || ' ', i, 3) AS trigram
    FROM q_words, range(1, length(w) + 2) r(i)
)
SELECT trigram, _id, CAST(count(*) OVER (PARTITION BY _id) AS INTEGER) AS n_trigrams FROM q_grams
