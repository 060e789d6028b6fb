-- uses: train_reviews, similar_products
WITH likes AS (
    SELECT reviewer_id, asin
    FROM train_reviews JOIN (SELECT row_no, unix_review_time FROM reviews) USING (row_no)
    WHERE overall >= 4 AND reviewer_id IS NOT NULL AND asin IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY reviewer_id ORDER BY overall DESC, unix_review_time DESC NULLS LAST, row_no
    ) <= 5
), sums AS (
    SELECT reviewer_id, neighbor_asin AS asin, round(sum(similarity), 9) AS score
    FROM likes JOIN similar_products USING (asin) GROUP BY ALL
)
SELECT reviewer_id, (row_number() OVER (PARTITION BY reviewer_id ORDER BY score DESC, asin))::INT AS rank,
    asin, score
FROM sums
