-- uses: clean_reviews
SELECT overall, count(*) AS num_reviews, count(*) / sum(count(*)) OVER () AS share,
    (overall >= 4)::INT AS is_positive,
    (sum(count(*)) OVER (PARTITION BY overall >= 4))::BIGINT AS class_reviews,
    class_reviews / sum(count(*)) OVER () AS class_share
FROM clean_reviews
GROUP BY overall
