-- uses: known_reviews, mf_scores
WITH scored AS (
    SELECT label, score,
        sum(1 - label) OVER (ORDER BY score) - sum(1 - label) OVER (PARTITION BY score) / 2 AS beaten
    FROM known_reviews JOIN mf_scores USING (user_id, item_id)
    WHERE split = 'val'
)
SELECT count(*) AS num_rows,
    avg(-ln(greatest(CASE label WHEN 1 THEN score ELSE 1 - score END, exp(-100)))) AS loss,
    sum(label * beaten) / nullif(sum(label) * sum(1 - label), 0) AS auc,
    coalesce(avg(label) FILTER (score > 0.5), 0) AS precision,
    coalesce(avg((score > 0.5)::INT) FILTER (label = 1), 0) AS recall,
    coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
FROM scored
