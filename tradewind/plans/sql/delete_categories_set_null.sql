-- uses: warehouse
SELECT product_id,
       CASE WHEN category_name IN ('artigos_festa', 'cadeiras_gamer') THEN NULL ELSE category_name END AS category_name
FROM w_products
