-- uses: warehouse
q_accounts AS (SELECT customer_id, customer_unique_id FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY src_line) = 1),
q_active AS (
    SELECT DISTINCT a.customer_unique_id AS person, date_trunc('month', o.purchase_timestamp) AS month
    FROM w_orders o JOIN q_accounts a USING (customer_id)
),
q_cohorts AS (SELECT person, min(month) AS cohort_month FROM q_active GROUP BY 1),
q_sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM q_cohorts GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since, s.cohort_size,
       count(*) AS active_persons, count(*) / s.cohort_size AS retained_share
FROM q_active a JOIN q_cohorts c USING (person) JOIN q_sizes s USING (cohort_month)
GROUP BY c.cohort_month, 2, s.cohort_size
