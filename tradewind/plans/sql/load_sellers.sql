-- uses: warehouse
SELECT id, seller_id, geolocation_id, name, zip_code_prefix FROM w_sellers
