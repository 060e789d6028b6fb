-- uses: score_mf
WITH classes AS (
    SELECT entry,
        coalesce(avg((label = class)::INT) FILTER (predicted = class), 0) AS precision,
        coalesce(avg((predicted = class)::INT) FILTER (label = class), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
        count(*) FILTER (label = class) AS support
    FROM (VALUES ('Negative', 0), ('Positive', 1)) titles(entry, class) LEFT JOIN score_mf ON true
    GROUP BY entry
)
SELECT * FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce(avg((label = predicted)::INT), 0), count(*) FROM score_mf
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', sum(precision * support) / greatest(sum(support), 1),
    sum(recall * support) / greatest(sum(support), 1), sum(f1 * support) / greatest(sum(support), 1),
    sum(support)::BIGINT
FROM classes
