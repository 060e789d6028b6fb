-- uses: known_reviews, ncf_scores
SELECT row_no, user_id, item_id, label, score, (score > 0.5)::INT AS predicted
FROM known_reviews JOIN ncf_scores USING (user_id, item_id)
WHERE split = 'test'
