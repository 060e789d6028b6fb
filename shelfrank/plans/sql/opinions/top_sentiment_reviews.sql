-- uses: sentiment_polarity
SELECT sentiment,
    (row_number() OVER (PARTITION BY sentiment ORDER BY round(abs(polarity), 9) DESC, row_no))::INT AS rank,
    row_no, asin, abs(polarity) AS sentiment_confidence, review_text
FROM sentiment_polarity JOIN reviews USING (row_no)
WHERE sentiment <> 'neutral'
QUALIFY rank <= 5
