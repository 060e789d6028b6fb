-- uses: analyze_review_sentiment
SELECT asin, count(*) AS total_reviews,
    count(*) FILTER (sentiment = 'positive') AS positive_count,
    count(*) FILTER (sentiment = 'negative') AS negative_count,
    count(*) FILTER (sentiment = 'neutral') AS neutral_count,
    avg((sentiment = 'positive')::INT) AS positive_ratio,
    avg((sentiment = 'negative')::INT) AS negative_ratio,
    avg((sentiment = 'neutral')::INT) AS neutral_ratio,
    avg(sentiment_confidence) AS avg_confidence
FROM analyze_review_sentiment
WHERE asin IS NOT NULL
GROUP BY asin
