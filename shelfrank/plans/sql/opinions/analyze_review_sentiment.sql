-- uses: sentiment_polarity, lexicon_hits
SELECT row_no, asin, sentiment, abs(polarity) AS sentiment_confidence, positive_words_count, negative_words_count
FROM reviews JOIN sentiment_polarity USING (row_no) JOIN lexicon_hits USING (row_no)
