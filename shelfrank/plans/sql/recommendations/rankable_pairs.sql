-- uses: product_catalog
-- Every user with every rankable product.
SELECT user_id, item_id, asin, seen.asin IS NOT NULL AS is_seen,
    NOT is_seen OR bool_and(seen.asin IS NOT NULL) OVER (PARTITION BY user_id) AS is_candidate
FROM user_embeddings
CROSS JOIN (SELECT item_id, asin FROM item_embeddings SEMI JOIN product_catalog USING (asin))
LEFT JOIN (SELECT DISTINCT reviewer_id, asin FROM train_reviews) seen USING (reviewer_id, asin)
