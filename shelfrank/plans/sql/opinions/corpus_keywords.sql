-- uses: keyword_occurrences
SELECT (row_number() OVER (ORDER BY count(*) DESC, min([row_no, place])))::INT AS rank, word, count(*) AS freq
FROM keyword_occurrences
GROUP BY word
QUALIFY rank <= 10
