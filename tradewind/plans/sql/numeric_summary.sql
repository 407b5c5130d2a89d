SELECT 'src_line' AS column_name, count(CASE WHEN NOT isnan(CAST(src_line AS DOUBLE)) THEN CAST(src_line AS DOUBLE) END) AS count, avg(CASE WHEN NOT isnan(CAST(src_line AS DOUBLE)) THEN CAST(src_line AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(CAST(src_line AS DOUBLE)) THEN CAST(src_line AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(CAST(src_line AS DOUBLE)) THEN CAST(src_line AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(CAST(src_line AS DOUBLE)) THEN CAST(src_line AS DOUBLE) END, 0.25) AS p25, quantile_cont(CASE WHEN NOT isnan(CAST(src_line AS DOUBLE)) THEN CAST(src_line AS DOUBLE) END, 0.5) AS p50, quantile_cont(CASE WHEN NOT isnan(CAST(src_line AS DOUBLE)) THEN CAST(src_line AS DOUBLE) END, 0.75) AS p75, max(CASE WHEN NOT isnan(CAST(src_line AS DOUBLE)) THEN CAST(src_line AS DOUBLE) END) AS max FROM products
UNION ALL SELECT 'product_weight_g' AS column_name, count(CASE WHEN NOT isnan(CAST(product_weight_g AS DOUBLE)) THEN CAST(product_weight_g AS DOUBLE) END) AS count, avg(CASE WHEN NOT isnan(CAST(product_weight_g AS DOUBLE)) THEN CAST(product_weight_g AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(CAST(product_weight_g AS DOUBLE)) THEN CAST(product_weight_g AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(CAST(product_weight_g AS DOUBLE)) THEN CAST(product_weight_g AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(CAST(product_weight_g AS DOUBLE)) THEN CAST(product_weight_g AS DOUBLE) END, 0.25) AS p25, quantile_cont(CASE WHEN NOT isnan(CAST(product_weight_g AS DOUBLE)) THEN CAST(product_weight_g AS DOUBLE) END, 0.5) AS p50, quantile_cont(CASE WHEN NOT isnan(CAST(product_weight_g AS DOUBLE)) THEN CAST(product_weight_g AS DOUBLE) END, 0.75) AS p75, max(CASE WHEN NOT isnan(CAST(product_weight_g AS DOUBLE)) THEN CAST(product_weight_g AS DOUBLE) END) AS max FROM products
UNION ALL SELECT 'product_length_cm' AS column_name, count(CASE WHEN NOT isnan(CAST(product_length_cm AS DOUBLE)) THEN CAST(product_length_cm AS DOUBLE) END) AS count, avg(CASE WHEN NOT isnan(CAST(product_length_cm AS DOUBLE)) THEN CAST(product_length_cm AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(CAST(product_length_cm AS DOUBLE)) THEN CAST(product_length_cm AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(CAST(product_length_cm AS DOUBLE)) THEN CAST(product_length_cm AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(CAST(product_length_cm AS DOUBLE)) THEN CAST(product_length_cm AS DOUBLE) END, 0.25) AS p25, quantile_cont(CASE WHEN NOT isnan(CAST(product_length_cm AS DOUBLE)) THEN CAST(product_length_cm AS DOUBLE) END, 0.5) AS p50, quantile_cont(CASE WHEN NOT isnan(CAST(product_length_cm AS DOUBLE)) THEN CAST(product_length_cm AS DOUBLE) END, 0.75) AS p75, max(CASE WHEN NOT isnan(CAST(product_length_cm AS DOUBLE)) THEN CAST(product_length_cm AS DOUBLE) END) AS max FROM products
UNION ALL SELECT 'product_height_cm' AS column_name, count(CASE WHEN NOT isnan(CAST(product_height_cm AS DOUBLE)) THEN CAST(product_height_cm AS DOUBLE) END) AS count, avg(CASE WHEN NOT isnan(CAST(product_height_cm AS DOUBLE)) THEN CAST(product_height_cm AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(CAST(product_height_cm AS DOUBLE)) THEN CAST(product_height_cm AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(CAST(product_height_cm AS DOUBLE)) THEN CAST(product_height_cm AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(CAST(product_height_cm AS DOUBLE)) THEN CAST(product_height_cm AS DOUBLE) END, 0.25) AS p25, quantile_cont(CASE WHEN NOT isnan(CAST(product_height_cm AS DOUBLE)) THEN CAST(product_height_cm AS DOUBLE) END, 0.5) AS p50, quantile_cont(CASE WHEN NOT isnan(CAST(product_height_cm AS DOUBLE)) THEN CAST(product_height_cm AS DOUBLE) END, 0.75) AS p75, max(CASE WHEN NOT isnan(CAST(product_height_cm AS DOUBLE)) THEN CAST(product_height_cm AS DOUBLE) END) AS max FROM products
UNION ALL SELECT 'product_width_cm' AS column_name, count(CASE WHEN NOT isnan(CAST(product_width_cm AS DOUBLE)) THEN CAST(product_width_cm AS DOUBLE) END) AS count, avg(CASE WHEN NOT isnan(CAST(product_width_cm AS DOUBLE)) THEN CAST(product_width_cm AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(CAST(product_width_cm AS DOUBLE)) THEN CAST(product_width_cm AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(CAST(product_width_cm AS DOUBLE)) THEN CAST(product_width_cm AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(CAST(product_width_cm AS DOUBLE)) THEN CAST(product_width_cm AS DOUBLE) END, 0.25) AS p25, quantile_cont(CASE WHEN NOT isnan(CAST(product_width_cm AS DOUBLE)) THEN CAST(product_width_cm AS DOUBLE) END, 0.5) AS p50, quantile_cont(CASE WHEN NOT isnan(CAST(product_width_cm AS DOUBLE)) THEN CAST(product_width_cm AS DOUBLE) END, 0.75) AS p75, max(CASE WHEN NOT isnan(CAST(product_width_cm AS DOUBLE)) THEN CAST(product_width_cm AS DOUBLE) END) AS max FROM products
UNION ALL SELECT 'product_photos_qty' AS column_name, count(CASE WHEN NOT isnan(CAST(product_photos_qty AS DOUBLE)) THEN CAST(product_photos_qty AS DOUBLE) END) AS count, avg(CASE WHEN NOT isnan(CAST(product_photos_qty AS DOUBLE)) THEN CAST(product_photos_qty AS DOUBLE) END) AS mean, stddev_samp(CASE WHEN NOT isnan(CAST(product_photos_qty AS DOUBLE)) THEN CAST(product_photos_qty AS DOUBLE) END) AS std, min(CASE WHEN NOT isnan(CAST(product_photos_qty AS DOUBLE)) THEN CAST(product_photos_qty AS DOUBLE) END) AS min, quantile_cont(CASE WHEN NOT isnan(CAST(product_photos_qty AS DOUBLE)) THEN CAST(product_photos_qty AS DOUBLE) END, 0.25) AS p25, quantile_cont(CASE WHEN NOT isnan(CAST(product_photos_qty AS DOUBLE)) THEN CAST(product_photos_qty AS DOUBLE) END, 0.5) AS p50, quantile_cont(CASE WHEN NOT isnan(CAST(product_photos_qty AS DOUBLE)) THEN CAST(product_photos_qty AS DOUBLE) END, 0.75) AS p75, max(CASE WHEN NOT isnan(CAST(product_photos_qty AS DOUBLE)) THEN CAST(product_photos_qty AS DOUBLE) END) AS max FROM products
