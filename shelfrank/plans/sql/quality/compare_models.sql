-- uses: score_mf, score_ncf, score_deepfm
WITH scored AS (
    SELECT 'mf' AS model, * FROM score_mf
    UNION ALL SELECT 'ncf', * FROM score_ncf
    UNION ALL SELECT 'deepfm', * FROM score_deepfm
), placed AS (
    SELECT *, row_number() OVER best_first AS place, sum(label) OVER best_first AS found,
        sum(1 - label) OVER (PARTITION BY model ORDER BY score)
            - sum(1 - label) OVER (PARTITION BY model, score) / 2 AS beaten
    FROM scored
    WINDOW best_first AS (PARTITION BY model ORDER BY score DESC, row_no)
)
SELECT model,
    sum(label * beaten) / nullif(sum(label) * sum(1 - label), 0) AS auc,
    coalesce(avg((label = predicted)::INT), 0) AS accuracy,
    coalesce(avg(label) FILTER (predicted = 1), 0) AS precision,
    coalesce(avg(predicted) FILTER (label = 1), 0) AS recall,
    coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
    count(*) FILTER (label = 1 AND place <= 5) / 5 AS precision_at_5,
    coalesce(avg((place <= 5)::INT) FILTER (label = 1), 0) AS recall_at_5,
    count(*) FILTER (label = 1 AND place <= 10) / 10 AS precision_at_10,
    coalesce(avg((place <= 10)::INT) FILTER (label = 1), 0) AS recall_at_10,
    count(*) FILTER (label = 1 AND place <= 20) / 20 AS precision_at_20,
    coalesce(avg((place <= 20)::INT) FILTER (label = 1), 0) AS recall_at_20,
    coalesce(avg(found / place) FILTER (label = 1), 0) AS mean_ap
FROM (VALUES ('mf'), ('ncf'), ('deepfm')) models(model) LEFT JOIN placed USING (model)
GROUP BY model
