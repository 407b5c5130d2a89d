-- uses: warehouse
SELECT id, name FROM w_categories
