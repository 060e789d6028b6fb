-- uses: review_pieces
SELECT *
FROM (SELECT row_no, place, regexp_extract(piece, '[a-z0-9](.*[a-z0-9])?') AS word FROM review_pieces)
LEFT JOIN sentiment_lexicon USING (word)
WHERE word <> ''
