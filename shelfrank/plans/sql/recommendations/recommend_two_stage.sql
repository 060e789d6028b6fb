-- uses: mf_rankings, ncf_rankings
WITH reranked AS (
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY ncf.rank))::INT AS rank,
        asin, ncf.score, mf.score AS mf_score
    FROM mf_rankings mf JOIN ncf_rankings ncf USING (user_id, asin)
    WHERE mf.rank <= 500
)
SELECT * FROM reranked WHERE rank <= 10
