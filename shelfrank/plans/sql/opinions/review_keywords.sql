-- uses: keyword_occurrences
SELECT row_no, (row_number() OVER (PARTITION BY row_no ORDER BY count(*) DESC, min(place)))::INT AS rank,
    word, count(*) AS freq
FROM keyword_occurrences
GROUP BY row_no, word
QUALIFY rank <= 10
