-- uses: warehouse
SELECT id, product_id, category_id, category_name, name, CAST(NULL AS VARCHAR[]) AS images FROM w_products
