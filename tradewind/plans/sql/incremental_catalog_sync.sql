WITH old AS (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY src_line) = 1),
new AS (SELECT * FROM products_next QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY src_line) = 1),
documents AS (
    SELECT n.product_id, n.product_category_name AS category, o.product_id IS NULL AS added,
           {'product_weight_g': CASE WHEN NOT isnan(n.product_weight_g) THEN n.product_weight_g END, 'product_length_cm': CASE WHEN NOT isnan(n.product_length_cm) THEN n.product_length_cm END,
            'product_height_cm': CASE WHEN NOT isnan(n.product_height_cm) THEN n.product_height_cm END, 'product_width_cm': CASE WHEN NOT isnan(n.product_width_cm) THEN n.product_width_cm END,
            'product_photos_qty': CASE WHEN NOT isnan(n.product_photos_qty) THEN n.product_photos_qty END} AS attributes,
           {'product_weight_g': CASE WHEN NOT isnan(o.product_weight_g) THEN o.product_weight_g END, 'product_length_cm': CASE WHEN NOT isnan(o.product_length_cm) THEN o.product_length_cm END,
            'product_height_cm': CASE WHEN NOT isnan(o.product_height_cm) THEN o.product_height_cm END, 'product_width_cm': CASE WHEN NOT isnan(o.product_width_cm) THEN o.product_width_cm END,
            'product_photos_qty': CASE WHEN NOT isnan(o.product_photos_qty) THEN o.product_photos_qty END} IS NOT DISTINCT FROM attributes
           AND o.product_category_name IS NOT DISTINCT FROM n.product_category_name AS same,
           md5(concat_ws(chr(31), 'catalog_document', n.product_id)) AS digest
    FROM new n LEFT JOIN old o USING (product_id)
)
SELECT substr(digest, 1, 8) || '-' || substr(digest, 9, 4) || '-' || substr(digest, 13, 4) || '-' || substr(digest, 17, 4) || '-' || substr(digest, 21, 12) AS _id,
       product_id, 'Product_' || substr(product_id, 1, 8) AS name, category, CAST(NULL AS VARCHAR[]) AS images, attributes,
       CAST(NULL AS VARCHAR) AS description,
       CASE WHEN added THEN TIMESTAMP '2018-12-01 00:00:00' ELSE TIMESTAMP '2018-11-01 00:00:00' END AS created_at,
       CASE WHEN added OR NOT same THEN TIMESTAMP '2018-12-01 00:00:00' ELSE TIMESTAMP '2018-11-01 00:00:00' END AS updated_at
FROM documents
