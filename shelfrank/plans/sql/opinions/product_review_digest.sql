-- uses: product_sentiment, product_keywords
WITH strongest AS (
    SELECT asin,
        first(row_no ORDER BY round(sentiment_confidence, 9) DESC, row_no)
            FILTER (sentiment = 'positive') AS top_positive_row,
        first(row_no ORDER BY round(sentiment_confidence, 9) DESC, row_no)
            FILTER (sentiment = 'negative') AS top_negative_row
    FROM analyze_review_sentiment GROUP BY asin
), words AS (
    SELECT asin, list(word ORDER BY rank) AS keywords FROM product_keywords GROUP BY asin
)
SELECT asin, total_reviews, positive_ratio, negative_ratio, coalesce(keywords, []) AS keywords,
    top_positive_row, top_negative_row
FROM product_sentiment JOIN strongest USING (asin) LEFT JOIN words USING (asin)
