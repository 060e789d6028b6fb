-- uses: rankable_pairs
SELECT user_id, count(*) FILTER (is_seen) AS seen_count, count(*) FILTER (is_candidate) AS candidate_count,
    count(*) FILTER (NOT is_seen) = 0 AS fallback
FROM user_embeddings LEFT JOIN rankable_pairs USING (user_id)
GROUP BY user_id
