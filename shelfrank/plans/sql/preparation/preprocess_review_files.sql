-- uses: export_records
WITH filled AS (
    SELECT *,
        CASE WHEN regexp_full_match(helpful, ' *\[ *([0-9]{1,9} *(, *[0-9]{1,9} *)*)?\] *')
            THEN regexp_extract_all(helpful, '[0-9]+') END AS votes,
        coalesce(helpful_yes, votes[1]::INT, 0) AS yes_votes,
        coalesce(total_vote, votes[2]::INT, 0) AS all_votes,
        coalesce(day_diff, median(day_diff::DOUBLE) OVER (PARTITION BY file_id)) AS age
    FROM (SELECT DISTINCT * FROM export_records)
)
SELECT file_id, reviewer_id,
    CASE WHEN list_contains(titles, 'asin') THEN asin
        ELSE floor(overall * 1000 + (yes_votes % 100 + 100) % 100)::BIGINT::VARCHAR END AS product_key,
    overall,
    (overall >= 4)::INT AS is_positive,
    len(regexp_extract_all(review_text, '[^\pZ\t-\r\x1c-\x1f\x85]+'))::INT AS review_word_count,
    CASE WHEN all_votes > 0 THEN yes_votes / all_votes ELSE 0 END AS helpfulness_ratio,
    CASE WHEN list_contains(titles, 'day_diff') THEN 1 / nullif(1 + age / 30, 0) ELSE 0.5 END AS recency_score,
    coalesce(age <= 30, false)::INT AS is_recent,
    0.5 * (overall - 1) / 4 + 0.3 * helpfulness_ratio + 0.2 * recency_score AS engagement_score
FROM filled
WHERE overall BETWEEN 1 AND 5 AND NOT isnan(overall) AND (review_text IS NOT NULL OR NOT list_contains(titles, 'reviewText'))
