WITH q_docs AS (SELECT DISTINCT _id, name FROM catalog_docs),
q_terms AS (
    SELECT DISTINCT string_split(name, ' ')[1] || ' ' || string_split(name, ' ')[2] || ' '
           || substr(string_split(name, ' ')[3], 1, length(string_split(name, ' ')[3]) - 1) AS term
    FROM q_docs WHERE name IS NOT NULL AND len(string_split(name, ' ')) >= 3
),
q_doc_words AS (SELECT _id, unnest(regexp_extract_all(lower(name), '[\p{L}\p{N}]+')) AS w FROM q_docs),
q_doc_grams AS (SELECT DISTINCT _id, substr('  ' || w || ' ', i, 3) AS g FROM q_doc_words, range(1, length(w) + 2) r(i)),
q_doc_sizes AS (SELECT _id, count(*) AS n FROM q_doc_grams GROUP BY _id),
q_term_words AS (SELECT term, unnest(regexp_extract_all(lower(term), '[\p{L}\p{N}]+')) AS w FROM q_terms),
q_term_grams AS (SELECT DISTINCT term, substr('  ' || w || ' ', i, 3) AS g FROM q_term_words, range(1, length(w) + 2) r(i)),
q_term_sizes AS (SELECT term, count(*) AS n FROM q_term_grams GROUP BY term),
q_shared AS (SELECT t.term, d._id, count(*) AS shared FROM q_term_grams t JOIN q_doc_grams d USING (g) GROUP BY 1, 2),
q_scores AS (
    SELECT s.term, s._id, CAST(s.shared AS DOUBLE) / (ts.n + ds.n - s.shared) AS score
    FROM q_shared s JOIN q_term_sizes ts USING (term) JOIN q_doc_sizes ds USING (_id)
)
SELECT term, _id, score FROM q_scores WHERE score >= 0.3
QUALIFY row_number() OVER (PARTITION BY term ORDER BY score DESC, _id) <= 5
