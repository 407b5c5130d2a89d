-- uses: warehouse
SELECT payment_type, count(*) AS payments, CAST(sum(payment_value) AS DECIMAL(20, 2)) AS total_value,
       CAST(avg(payment_installments) AS DOUBLE) AS avg_installments
FROM w_order_payments
GROUP BY payment_type
ORDER BY total_value DESC, payment_type
