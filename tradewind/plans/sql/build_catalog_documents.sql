-- uses: warehouse
q_first AS (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY src_line) = 1)
SELECT (substr(md5(concat_ws(chr(31), 'catalog_document', p.product_id)), 1, 8) || '-' || substr(md5(concat_ws(chr(31), 'catalog_document', p.product_id)), 9, 4) || '-' || substr(md5(concat_ws(chr(31), 'catalog_document', p.product_id)), 13, 4) || '-' || substr(md5(concat_ws(chr(31), 'catalog_document', p.product_id)), 17, 4) || '-' || substr(md5(concat_ws(chr(31), 'catalog_document', p.product_id)), 21, 12)) AS _id,
       p.product_id, p.name, p.category_name AS category, CAST(NULL AS VARCHAR[]) AS images,
       struct_pack(product_weight_g := CASE WHEN NOT isnan(f.product_weight_g) THEN f.product_weight_g END, product_length_cm := CASE WHEN NOT isnan(f.product_length_cm) THEN f.product_length_cm END, product_height_cm := CASE WHEN NOT isnan(f.product_height_cm) THEN f.product_height_cm END, product_width_cm := CASE WHEN NOT isnan(f.product_width_cm) THEN f.product_width_cm END, product_photos_qty := CASE WHEN NOT isnan(f.product_photos_qty) THEN f.product_photos_qty END) AS attributes,
       CAST(NULL AS VARCHAR) AS description,
       TIMESTAMP '2018-11-01 00:00:00' AS created_at, TIMESTAMP '2018-11-01 00:00:00' AS updated_at
FROM w_products p JOIN q_first f USING (product_id)
