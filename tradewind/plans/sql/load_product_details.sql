-- uses: warehouse
q_first AS (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY src_line) = 1)
SELECT product_id, '{' || concat_ws(',', CASE WHEN CASE WHEN NOT isnan(product_weight_g) THEN product_weight_g END IS NOT NULL THEN '"product_weight_g":' || CAST(product_weight_g AS VARCHAR) END, CASE WHEN CASE WHEN NOT isnan(product_length_cm) THEN product_length_cm END IS NOT NULL THEN '"product_length_cm":' || CAST(product_length_cm AS VARCHAR) END, CASE WHEN CASE WHEN NOT isnan(product_height_cm) THEN product_height_cm END IS NOT NULL THEN '"product_height_cm":' || CAST(product_height_cm AS VARCHAR) END, CASE WHEN CASE WHEN NOT isnan(product_width_cm) THEN product_width_cm END IS NOT NULL THEN '"product_width_cm":' || CAST(product_width_cm AS VARCHAR) END, CASE WHEN CASE WHEN NOT isnan(product_photos_qty) THEN product_photos_qty END IS NOT NULL THEN '"product_photos_qty":' || CAST(product_photos_qty AS VARCHAR) END) || '}' AS attributes, CAST(NULL AS VARCHAR) AS description
FROM q_first
