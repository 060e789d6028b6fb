-- uses: distinct_reviews
SELECT row_no, reviewer_id, asin, copies FROM distinct_reviews
