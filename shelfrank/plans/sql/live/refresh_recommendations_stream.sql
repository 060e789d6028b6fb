-- uses: ingest_interactions, rankable_pairs, mf_scores
WITH marked AS (
    SELECT user_id, asin, score, is_seen OR rated.item_id IS NOT NULL AS is_used
    FROM rankable_pairs JOIN mf_scores USING (user_id, item_id)
    LEFT JOIN (SELECT DISTINCT user_id, item_id FROM ingest_interactions WHERE interaction_type = 'rate') rated
        USING (user_id, item_id)
), open_pairs AS (
    SELECT * FROM marked QUALIFY NOT is_used OR bool_and(is_used) OVER (PARTITION BY user_id)
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, asin))::INT AS rank, asin, score,
    last_interaction_at
FROM open_pairs
LEFT JOIN (SELECT user_id, max(logged_at) AS last_interaction_at FROM ingest_interactions GROUP BY user_id)
    USING (user_id)
QUALIFY rank <= 10
