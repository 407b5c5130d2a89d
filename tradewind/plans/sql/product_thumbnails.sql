WITH q_docs AS (SELECT * FROM catalog_docs QUALIFY row_number() OVER (PARTITION BY _id) = 1)
SELECT _id, name, CASE WHEN len(images) >= 1 THEN images[1] END AS thumbnail_url
FROM q_docs WHERE images IS NOT NULL
ORDER BY name, _id
