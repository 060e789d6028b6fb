-- uses: preprocess_reviews
SELECT count(*) AS total_reviews, count(DISTINCT user_idx) AS num_users, count(DISTINCT item_idx) AS num_items,
    avg(is_positive) AS positive_rate, avg(overall) AS avg_rating, avg(review_word_count) AS avg_review_length
FROM preprocess_reviews
