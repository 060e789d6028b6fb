-- uses: train_reviews
SELECT user_id, users.reviewer_id IS NOT NULL AS known, count(row_no) AS total_reviews,
    coalesce(avg(overall), 0) AS avg_rating, count(*) FILTER (overall >= 4) AS positive_reviews,
    100 * positive_reviews / greatest(total_reviews, 1) AS engagement_pct,
    coalesce(list(asin ORDER BY row_no) FILTER (asin IS NOT NULL), []) AS reviewed_asins
FROM (SELECT DISTINCT user_id FROM rec_requests WHERE user_id IS NOT NULL)
LEFT JOIN user_embeddings users USING (user_id)
LEFT JOIN train_reviews USING (reviewer_id)
GROUP BY user_id, known
