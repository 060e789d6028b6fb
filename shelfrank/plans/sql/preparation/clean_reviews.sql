-- uses: distinct_reviews, parse_helpful_votes
SELECT row_no, reviewer_id, asin, overall, review_text, coalesce(summary, '') AS summary,
    votes.helpful_yes, votes.total_vote,
    coalesce(day_diff, (SELECT median(day_diff::DOUBLE) FROM distinct_reviews)) AS day_diff,
    unix_review_time
FROM distinct_reviews JOIN parse_helpful_votes votes USING (row_no)
WHERE overall BETWEEN 1 AND 5 AND NOT isnan(overall) AND review_text <> ''
