-- uses: distinct_reviews
WITH fates AS (
    SELECT reviewer_id, asin,
        CASE
            WHEN row_no NOT IN (SELECT row_no FROM distinct_reviews) THEN 'duplicate'
            WHEN overall IS NULL OR isnan(overall) THEN 'unrated'
            WHEN overall < 1 OR overall > 5 THEN 'out of range'
            WHEN coalesce(review_text, '') = '' THEN 'empty'
            ELSE 'clean'
        END AS fate
    FROM reviews
)
SELECT count(*) AS input_rows,
    count(*) FILTER (fate = 'duplicate') AS duplicates_removed,
    count(*) FILTER (fate = 'unrated') AS missing_rating,
    count(*) FILTER (fate = 'out of range') AS bad_rating,
    count(*) FILTER (fate = 'empty') AS empty_text,
    count(*) FILTER (fate = 'clean') AS clean_rows,
    count(DISTINCT [reviewer_id]) FILTER (fate = 'clean') AS num_users,
    count(DISTINCT [asin]) FILTER (fate = 'clean') AS num_items
FROM fates
