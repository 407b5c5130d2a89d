-- uses: warehouse
SELECT order_id, item_sequence, product_id, seller_id, price, freight_value FROM w_order_items
