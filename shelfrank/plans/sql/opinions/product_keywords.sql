-- uses: keyword_occurrences
SELECT asin, (row_number() OVER (PARTITION BY asin ORDER BY count(*) DESC, min([row_no, place])))::INT AS rank,
    word, count(*) AS freq
FROM keyword_occurrences JOIN reviews USING (row_no)
WHERE asin IS NOT NULL
GROUP BY asin, word
QUALIFY rank <= 10
