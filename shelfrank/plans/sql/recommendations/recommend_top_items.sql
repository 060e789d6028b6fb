-- uses: rankable_pairs, mf_scores
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, asin))::INT AS rank,
    item_id, asin, score
FROM rankable_pairs JOIN mf_scores USING (user_id, item_id)
QUALIFY rank <= 10
