-- uses: warehouse
q_totals AS (
    SELECT order_id,
           coalesce((SELECT sum(price + coalesce(freight_value, 0)) FROM w_order_items i WHERE i.order_id = o.order_id), 0) AS due,
           coalesce((SELECT sum(payment_value) FROM w_order_payments p WHERE p.order_id = o.order_id), 0) AS paid
    FROM w_orders o
)
SELECT order_id, CAST(due AS DECIMAL(20, 2)) AS total_due, CAST(paid AS DECIMAL(20, 2)) AS total_paid,
       CAST(paid - due AS DECIMAL(20, 2)) AS difference
FROM q_totals
WHERE due <> paid
