-- uses: mf_rankings, user_text_rankings
WITH scaled AS (
    SELECT user_id, asin, weight,
        coalesce((score - min(score) OVER own) / nullif(max(score) OVER own - min(score) OVER own, 0), 1) AS x
    FROM (SELECT *, 0.7 AS weight FROM mf_rankings UNION ALL SELECT *, 0.3 FROM user_text_rankings)
    WHERE rank <= 20
    WINDOW own AS (PARTITION BY user_id, weight)
), mixed AS (
    SELECT user_id, asin, round(sum(weight * x), 9) AS score FROM scaled GROUP BY ALL
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, asin))::INT AS rank, asin, score
FROM mixed
QUALIFY rank <= 10
