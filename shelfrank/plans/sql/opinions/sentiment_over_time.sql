-- uses: sentiment_polarity
SELECT DATE '1970-01-01' + (unix_review_time // 86400)::INT AS review_date, count(*) AS total_reviews,
    avg((sentiment = 'positive')::INT) AS positive_ratio
FROM sentiment_polarity JOIN reviews USING (row_no)
WHERE unix_review_time BETWEEN 0 AND 253402300799
GROUP BY ALL
