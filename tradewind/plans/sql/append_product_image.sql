WITH q_docs AS (SELECT DISTINCT _id, images FROM catalog_docs)
SELECT _id,
       CASE WHEN _id = (SELECT min(_id) FROM q_docs)
            THEN list_append(coalesce(images, CAST([] AS VARCHAR[])), 'https://img.shop.invalid/p/added/1.jpg')
            ELSE images END AS images
FROM q_docs
