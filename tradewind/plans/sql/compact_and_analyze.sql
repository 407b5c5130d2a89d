-- uses: warehouse
SELECT id, order_id, customer_id, order_status, purchase_timestamp, approved_at, delivered_carrier_date,
       delivered_customer_date, estimated_delivery_date, update_at
FROM w_orders
