-- uses: warehouse
SELECT id, order_id, payment_sequential, payment_type, payment_installments, payment_value, update_at
FROM w_order_payments
