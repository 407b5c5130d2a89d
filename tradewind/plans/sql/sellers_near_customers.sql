-- uses: warehouse
q_homes AS (SELECT zip_code_prefix, any_value(lat) AS lat, any_value(lng) AS lng, count(*) AS customers FROM w_customers WHERE zip_code_prefix IS NOT NULL GROUP BY 1),
q_pairs AS (
    SELECT h.zip_code_prefix, s.seller_id, h.customers,
           2 * 6371.0 * asin(least(1.0, sqrt(
               pow(sin(radians(CAST(h.lat AS DOUBLE) - CAST(s.lat AS DOUBLE)) / 2), 2)
               + cos(radians(CAST(s.lat AS DOUBLE))) * cos(radians(CAST(h.lat AS DOUBLE)))
                 * pow(sin(radians(CAST(h.lng AS DOUBLE) - CAST(s.lng AS DOUBLE)) / 2), 2)))) AS distance_km
    FROM q_homes h, w_sellers s WHERE s.zip_code_prefix IS NOT NULL
)
SELECT * FROM q_pairs WHERE distance_km <= 100
