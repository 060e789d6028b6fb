-- uses: clean_reviews, sentiment_polarity, sentiment_compound
WITH verdicts AS (
    SELECT 'polarity' AS method, row_no, sentiment FROM sentiment_polarity
    UNION ALL SELECT 'compound', row_no, sentiment FROM sentiment_compound
)
SELECT method, floor(overall)::INT AS stars, sentiment, count(*) AS num_reviews,
    count(*) / sum(count(*)) OVER (PARTITION BY method, stars) AS share
FROM verdicts JOIN clean_reviews USING (row_no)
GROUP BY method, stars, sentiment
