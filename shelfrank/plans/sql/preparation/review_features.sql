-- uses: clean_reviews
SELECT row_no,
    (overall >= 4)::INT AS is_positive,
    (overall - 1) / 4 AS rating_normalized,
    length(review_text)::INT AS review_length,
    len(regexp_extract_all(review_text, '[^\pZ\t-\r\x1c-\x1f\x85]+'))::INT AS review_word_count,
    length(summary)::INT AS summary_length,
    CASE WHEN total_vote > 0 THEN helpful_yes / total_vote ELSE 0 END AS helpfulness_ratio,
    1 / nullif(1 + day_diff / 30, 0) AS recency_score,
    coalesce(day_diff <= 30, false)::INT AS is_recent,
    0.5 * rating_normalized + 0.3 * helpfulness_ratio + 0.2 * recency_score AS engagement_score
FROM clean_reviews
