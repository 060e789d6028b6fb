-- uses: train_reviews
SELECT asin, avg(overall) AS avg_rating, count(*) AS num_reviews, avg(is_positive) AS positive_ratio
FROM train_reviews
WHERE asin IS NOT NULL
GROUP BY asin
