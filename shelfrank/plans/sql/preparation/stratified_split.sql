-- uses: clean_reviews
WITH placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY overall >= 4 ORDER BY md5('42:' || row_no), row_no) AS place,
        count(*) OVER (PARTITION BY overall >= 4) AS n
    FROM clean_reviews
)
SELECT row_no, reviewer_id, asin, overall, (overall >= 4)::INT AS is_positive,
    CASE
        WHEN place <= round(n / 5) THEN 'test'
        WHEN place <= round(n / 5) + round((n - round(n / 5)) / 8) THEN 'val'
        ELSE 'train'
    END AS split
FROM placed
