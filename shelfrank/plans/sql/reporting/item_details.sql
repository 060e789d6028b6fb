-- uses: product_catalog
SELECT item_id, asin, num_reviews IS NOT NULL AS found, avg_rating, num_reviews, positive_ratio
FROM (SELECT DISTINCT item_id FROM interactions WHERE item_id IS NOT NULL)
LEFT JOIN item_embeddings USING (item_id)
LEFT JOIN product_catalog USING (asin)
