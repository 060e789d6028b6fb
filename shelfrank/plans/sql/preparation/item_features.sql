-- uses: preprocess_reviews
SELECT item_idx, asin, avg(overall) AS avg_rating, coalesce(stddev_samp(overall), 0) AS rating_std,
    count(*) AS review_count, count(DISTINCT user_idx) AS unique_users, avg(is_positive) AS positive_ratio,
    sum(helpful_yes)::BIGINT AS total_helpful, avg(helpfulness_ratio) AS avg_helpfulness
FROM preprocess_reviews
GROUP BY ALL
