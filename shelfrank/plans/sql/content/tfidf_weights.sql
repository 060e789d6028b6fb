-- uses: tfidf_vocabulary
SELECT asin, term, count(*) AS term_count,
    count(*) * idf / sqrt(sum((count(*) * idf) ** 2) OVER (PARTITION BY asin)) AS weight
FROM product_terms JOIN tfidf_vocabulary USING (term)
GROUP BY asin, term, idf
