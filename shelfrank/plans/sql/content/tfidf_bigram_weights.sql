-- uses: product_terms
WITH terms AS (
    SELECT asin, term FROM product_terms
    UNION ALL
    SELECT asin, term || ' ' || lead(term) OVER (PARTITION BY row_no, part_no ORDER BY place) FROM product_terms
), vocabulary AS (
    SELECT term, ln((1 + n) / (1 + count(DISTINCT asin))) + 1 AS idf
    FROM terms, (SELECT count(DISTINCT asin) AS n FROM product_pieces)
    WHERE term IS NOT NULL AND n >= 2
    GROUP BY term, n
    ORDER BY count(*) DESC, term
    LIMIT 1000
)
SELECT asin, term, count(*) AS term_count,
    count(*) * idf / sqrt(sum((count(*) * idf) ** 2) OVER (PARTITION BY asin)) AS weight
FROM terms JOIN vocabulary USING (term)
GROUP BY asin, term, idf
