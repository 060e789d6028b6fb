-- uses: score_mf
WITH placed AS (
    SELECT user_id, label, row_number() OVER best_first AS place, sum(label) OVER best_first AS found,
        sum(label) OVER (PARTITION BY user_id) AS relevant, unnest([5, 10, 20]) AS k
    FROM score_mf
    WINDOW best_first AS (PARTITION BY user_id ORDER BY score DESC, row_no)
)
SELECT user_id, k, sum(label) / k AS precision_at_k, sum(label) / relevant AS recall_at_k,
    sum(label * found / place) / least(relevant, k) AS ap_at_k,
    sum(label / log2(place + 1)) / sum(1 / log2(place + 1)) FILTER (place <= relevant) AS ndcg_at_k
FROM placed
WHERE relevant > 0 AND place <= k
GROUP BY user_id, k, relevant
