WITH cells AS (
    UNPIVOT (
        SELECT 1 AS side, product_id, coalesce('=' || product_category_name, '') AS product_category_name,
               coalesce(CAST(CASE WHEN NOT isnan(product_weight_g) THEN product_weight_g + 0.0 END AS VARCHAR), '') AS product_weight_g,
               coalesce(CAST(CASE WHEN NOT isnan(product_length_cm) THEN product_length_cm + 0.0 END AS VARCHAR), '') AS product_length_cm,
               coalesce(CAST(CASE WHEN NOT isnan(product_height_cm) THEN product_height_cm + 0.0 END AS VARCHAR), '') AS product_height_cm,
               coalesce(CAST(CASE WHEN NOT isnan(product_width_cm) THEN product_width_cm + 0.0 END AS VARCHAR), '') AS product_width_cm,
               coalesce(CAST(CASE WHEN NOT isnan(product_photos_qty) THEN product_photos_qty + 0.0 END AS VARCHAR), '') AS product_photos_qty
        FROM (SELECT * FROM products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY src_line) = 1)
        UNION ALL
        SELECT 2, product_id, coalesce('=' || product_category_name, ''),
               coalesce(CAST(CASE WHEN NOT isnan(product_weight_g) THEN product_weight_g + 0.0 END AS VARCHAR), ''),
               coalesce(CAST(CASE WHEN NOT isnan(product_length_cm) THEN product_length_cm + 0.0 END AS VARCHAR), ''),
               coalesce(CAST(CASE WHEN NOT isnan(product_height_cm) THEN product_height_cm + 0.0 END AS VARCHAR), ''),
               coalesce(CAST(CASE WHEN NOT isnan(product_width_cm) THEN product_width_cm + 0.0 END AS VARCHAR), ''),
               coalesce(CAST(CASE WHEN NOT isnan(product_photos_qty) THEN product_photos_qty + 0.0 END AS VARCHAR), '')
        FROM (SELECT * FROM products_next QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY src_line) = 1)
    ) ON COLUMNS(* EXCLUDE (side, product_id)) INTO NAME field VALUE content
),
fields AS (
    SELECT product_id, field, min(side) AS first_side, max(side) AS last_side, count(DISTINCT content) AS contents
    FROM cells GROUP BY product_id, field
)
SELECT product_id,
       CASE WHEN min(first_side) = 2 THEN 'added' WHEN max(last_side) = 1 THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN min(first_side) = 1 AND max(last_side) = 2 THEN list(field ORDER BY field) FILTER (WHERE contents > 1) END AS changed_fields
FROM fields
GROUP BY product_id
HAVING min(first_side) = 2 OR max(last_side) = 1 OR max(contents) > 1
