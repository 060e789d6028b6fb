-- uses: preprocess_reviews
SELECT user_idx, reviewer_id, avg(overall) AS avg_rating, coalesce(stddev_samp(overall), 0) AS rating_std,
    count(*) AS total_reviews, avg(is_positive) AS positive_ratio, count(DISTINCT item_idx) AS unique_items,
    sum(helpful_yes)::BIGINT AS total_helpful_votes, avg(review_word_count) AS avg_review_length
FROM preprocess_reviews
GROUP BY ALL
