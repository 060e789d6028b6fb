-- uses: rankable_pairs, deepfm_scores
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, asin))::INT AS rank, asin, score
FROM rankable_pairs JOIN deepfm_scores USING (user_id, item_id)
WHERE is_candidate
