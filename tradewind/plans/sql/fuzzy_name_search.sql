WITH q_docs AS (SELECT DISTINCT _id, name FROM catalog_docs),
q_words AS (
    SELECT _id, unnest(regexp_extract_all(lower(name), '[\p{L}\p{N}]+')) AS w FROM q_docs
),
q_grams AS (
    SELECT DISTINCT _id, substr('  ' || w || ' ', i, 3) AS g
    FROM q_words, range(1, length(w) + 2) r(i)
),
q_sizes AS (SELECT _id, count(*) AS n FROM q_grams GROUP BY _id),
q_term_words AS (SELECT unnest(regexp_extract_all(lower('wireles gadgt'), '[\p{L}\p{N}]+')) AS w),
q_term AS (
    SELECT DISTINCT substr('  ' || w || ' ', i, 3) AS g FROM q_term_words, range(1, length(w) + 2) r(i)
),
q_shared AS (SELECT _id, count(*) AS shared FROM q_grams JOIN q_term USING (g) GROUP BY _id),
q_scores AS (
    SELECT d._id, d.name,
           coalesce(CAST(s.shared AS DOUBLE) / (coalesce(z.n, 0) + (SELECT count(*) FROM q_term) - s.shared), 0.0) AS score
    FROM q_docs d LEFT JOIN q_shared s USING (_id) LEFT JOIN q_sizes z USING (_id)
)
SELECT _id, name, score FROM q_scores WHERE score >= 0.3 ORDER BY score DESC, _id LIMIT 5
