-- uses: train_reviews
WITH live AS (
    SELECT asin, rating
    FROM interactions JOIN item_embeddings USING (item_id)
    WHERE interaction_type = 'rate' AND user_id IS NOT NULL AND rating BETWEEN 1 AND 5 AND NOT isnan(rating)
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY received_at DESC, message_id DESC) = 1
)
SELECT asin, avg(rating) AS avg_rating, count(*) AS num_reviews, avg((rating >= 4)::INT) AS positive_ratio,
    count(*) FILTER (is_live) AS live_ratings
FROM (SELECT *, true AS is_live FROM live UNION ALL SELECT asin, overall, false FROM train_reviews)
WHERE asin IS NOT NULL
GROUP BY asin
