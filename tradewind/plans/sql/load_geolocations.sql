-- uses: warehouse
SELECT id, zip_code_prefix, lat, lng, city, state FROM w_geolocations
