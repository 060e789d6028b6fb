-- uses: scored_tokens
WITH means AS (
    SELECT row_no, coalesce(avg(polarity), 0) AS polarity,
        CASE WHEN cleaned_text = '' THEN 0.5 ELSE coalesce(avg(subjectivity), 0) END AS subjectivity
    FROM clean_review_text LEFT JOIN scored_tokens USING (row_no)
    GROUP BY row_no, cleaned_text = ''
)
SELECT *,
    CASE WHEN round(polarity, 9) > 0.1 THEN 'positive' WHEN round(polarity, 9) < -0.1 THEN 'negative'
        ELSE 'neutral' END AS sentiment
FROM means
