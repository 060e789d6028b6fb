-- uses: scored_tokens
WITH opinions AS (
    SELECT row_no, polarity, lag(multiplier) OVER in_text AS near, lag(multiplier, 2) OVER in_text AS far
    FROM scored_tokens
    WINDOW in_text AS (PARTITION BY row_no ORDER BY place)
    QUALIFY polarity IS NOT NULL
), means AS (
    SELECT row_no, avg(greatest(-1, least(1, polarity * coalesce(near * far, near, 1)))) AS mean,
        count(near) AS modified
    FROM opinions GROUP BY row_no
)
SELECT row_no, coalesce(mean, 0) AS polarity, coalesce(modified, 0)::INT AS modified_words,
    CASE WHEN round(mean, 9) > 0.1 THEN 'positive' WHEN round(mean, 9) < -0.1 THEN 'negative'
        ELSE 'neutral' END AS sentiment
FROM reviews LEFT JOIN means USING (row_no)
