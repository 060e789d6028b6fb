-- uses: text_similarities
SELECT asin AS asin_a, neighbor_asin AS asin_b, similarity
FROM text_similarities
WHERE asin < neighbor_asin AND similarity >= 0.9
