-- uses: text_similarities
SELECT asin, (row_number() OVER (PARTITION BY asin ORDER BY similarity DESC, neighbor_asin))::INT AS rank,
    neighbor_asin, similarity
FROM text_similarities
WHERE similarity > 0
QUALIFY rank <= 20
