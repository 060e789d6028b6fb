-- uses: popularity
WITH open_pairs AS (
    SELECT reviewer_id, popularity.*
    FROM (SELECT DISTINCT reviewer_id FROM clean_reviews WHERE reviewer_id IS NOT NULL)
    CROSS JOIN popularity
    LEFT JOIN (SELECT DISTINCT reviewer_id, asin FROM train_reviews) seen USING (reviewer_id, asin)
    QUALIFY seen.asin IS NULL OR bool_and(seen.asin IS NOT NULL) OVER (PARTITION BY reviewer_id)
)
SELECT reviewer_id, (row_number() OVER (PARTITION BY reviewer_id ORDER BY place))::INT AS rank,
    asin, avg_rating, num_reviews
FROM open_pairs
QUALIFY rank <= 10
