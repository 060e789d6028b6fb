-- uses: tfidf_weights
SELECT a.asin, b.asin AS neighbor_asin, round(sum(a.weight * b.weight), 9) AS similarity
FROM tfidf_weights a JOIN tfidf_weights b ON a.term = b.term AND a.asin <> b.asin
GROUP BY ALL
