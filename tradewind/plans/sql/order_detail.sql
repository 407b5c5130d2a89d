-- uses: warehouse
SELECT i.order_id, i.item_sequence, p.name AS product_name, p.category_name AS category, s.name AS seller,
       i.price, i.freight_value, CAST(i.price + i.freight_value AS DECIMAL(11, 2)) AS subtotal
FROM w_order_items i
JOIN w_products p USING (product_id)
JOIN w_sellers s USING (seller_id)
WHERE p.category_name IS NOT NULL
ORDER BY i.order_id, i.item_sequence
