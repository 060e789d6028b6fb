-- uses: sentiment_polarity, sentiment_compound
SELECT row_no, polarity, subjectivity, compound, positive_share, negative_share, neutral_share,
    sentiment_polarity.sentiment, abs(polarity) AS confidence
FROM sentiment_polarity JOIN sentiment_compound USING (row_no)
