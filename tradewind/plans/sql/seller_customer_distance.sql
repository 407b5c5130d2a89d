-- uses: warehouse
SELECT i.order_id, i.item_sequence,
       2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin(radians(CAST(c.lat AS DOUBLE) - CAST(s.lat AS DOUBLE)) / 2), 2)
           + cos(radians(CAST(s.lat AS DOUBLE))) * cos(radians(CAST(c.lat AS DOUBLE)))
             * pow(sin(radians(CAST(c.lng AS DOUBLE) - CAST(s.lng AS DOUBLE)) / 2), 2)))) AS distance_km
FROM w_order_items i
JOIN w_orders o USING (order_id)
JOIN w_customers c ON c.customer_id = o.customer_id
JOIN w_sellers s ON s.seller_id = i.seller_id
WHERE c.zip_code_prefix IS NOT NULL AND s.zip_code_prefix IS NOT NULL
