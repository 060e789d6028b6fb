-- uses: score_mf
WITH points AS (
    SELECT row_number() OVER downwards AS point, score AS threshold,
        sum(sum(label)) OVER downwards / sum(count(*)) OVER downwards AS precision,
        sum(sum(label)) OVER downwards / greatest(sum(sum(label)) OVER (), 1) AS recall
    FROM score_mf
    GROUP BY score
    WINDOW downwards AS (ORDER BY score DESC)
    UNION ALL SELECT 0, NULL, 1, 0
), steps AS (
    SELECT precision * (recall - lag(recall, 1, 0) OVER (ORDER BY point)) AS area FROM points
)
SELECT *, (SELECT sum(area) FROM steps) AS average_precision FROM points
