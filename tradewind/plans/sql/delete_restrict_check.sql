-- uses: warehouse
SELECT 'seller' AS entity, seller_id AS id, count(*) AS referencing_rows
FROM w_order_items
WHERE seller_id IN (SELECT seller_id FROM w_sellers)
GROUP BY seller_id
