-- uses: score_mf
SELECT row_number() OVER downwards AS point, score AS threshold,
    sum(sum(1 - label)) OVER downwards / nullif(sum(sum(1 - label)) OVER (), 0) AS fpr,
    sum(sum(label)) OVER downwards / nullif(sum(sum(label)) OVER (), 0) AS tpr
FROM score_mf
GROUP BY score
WINDOW downwards AS (ORDER BY score DESC)
UNION ALL
SELECT 0, NULL, 0 / nullif(sum(1 - label), 0), 0 / nullif(sum(label), 0) FROM score_mf
