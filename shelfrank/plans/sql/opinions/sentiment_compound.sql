-- uses: scored_tokens
WITH sums AS (
    SELECT row_no, coalesce(sum(valence), 0) AS s,
        coalesce(sum(valence + 1) FILTER (valence > 0), 0) AS p,
        coalesce(sum(1 - valence) FILTER (valence < 0), 0) AS n,
        count(word) FILTER (coalesce(valence, 0) = 0) AS z
    FROM reviews LEFT JOIN scored_tokens USING (row_no)
    GROUP BY row_no
)
SELECT row_no, s / sqrt(s * s + 15) AS compound,
    p / greatest(p + n + z, 1) AS positive_share,
    n / greatest(p + n + z, 1) AS negative_share,
    z / greatest(p + n + z, 1) AS neutral_share,
    CASE WHEN compound >= 0.05 THEN 'positive' WHEN compound <= -0.05 THEN 'negative' ELSE 'neutral' END
        AS sentiment
FROM sums
