-- uses: product_terms
SELECT term, count(*) AS total_count, count(DISTINCT asin) AS doc_freq, ln((1 + n) / (1 + doc_freq)) + 1 AS idf
FROM product_terms, (SELECT count(DISTINCT asin) AS n FROM product_pieces)
WHERE n >= 2
GROUP BY term, n
QUALIFY row_number() OVER (ORDER BY total_count DESC, term) <= least(100, 5 * n)
