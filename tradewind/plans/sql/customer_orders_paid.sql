-- uses: warehouse
SELECT o.customer_id, o.order_id, o.order_status, o.purchase_timestamp,
       CAST(sum(p.payment_value) AS DECIMAL(20, 2)) AS total_paid
FROM w_orders o
JOIN w_order_payments p USING (order_id)
GROUP BY 1, 2, 3, 4
ORDER BY o.customer_id, o.purchase_timestamp DESC, o.order_id
