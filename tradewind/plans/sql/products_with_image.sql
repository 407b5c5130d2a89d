WITH q_docs AS (SELECT DISTINCT _id, name, images FROM catalog_docs),
q_url AS (SELECT arg_min(images[1], _id) AS url FROM q_docs WHERE len(images) > 0)
SELECT _id, name FROM q_docs WHERE list_contains(images, (SELECT url FROM q_url))
