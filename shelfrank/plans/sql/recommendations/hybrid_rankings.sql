-- uses: ncf_rankings, user_text_rankings
WITH mixed AS (
    SELECT user_id, asin, coalesce(ml.score, 0) AS ml_score, coalesce(nlp.score, 0) AS text_score,
        round(0.7 * ml_score + 0.3 * text_score, 10) AS score
    FROM (SELECT * FROM ncf_rankings WHERE rank <= 20) ml
    FULL JOIN (SELECT * FROM user_text_rankings WHERE rank <= 20) nlp USING (user_id, asin)
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, asin))::INT AS rank,
    asin, score, ml_score, text_score
FROM mixed
