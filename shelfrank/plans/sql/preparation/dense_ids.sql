-- uses: clean_reviews
WITH firsts AS (
    SELECT 'user' AS kind, reviewer_id AS natural_key, min(row_no) AS first_row_no FROM clean_reviews GROUP BY ALL
    UNION ALL
    SELECT 'item', asin, min(row_no) FROM clean_reviews GROUP BY ALL
)
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY first_row_no) - 1 AS idx, natural_key, first_row_no
FROM firsts
