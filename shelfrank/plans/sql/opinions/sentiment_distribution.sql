-- uses: sentiment_polarity
SELECT sentiment, count(row_no) AS num_reviews, count(row_no) / nullif((SELECT count(*) FROM reviews), 0) AS share
FROM (VALUES ('positive'), ('negative'), ('neutral')) kinds(sentiment)
LEFT JOIN sentiment_polarity USING (sentiment)
GROUP BY sentiment
