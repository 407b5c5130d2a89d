-- uses: warehouse
SELECT id, customer_id, geolocation_id, name, zip_code_prefix FROM w_customers
