-- uses: text_rankings
SELECT user_id, rank, asin, score FROM text_rankings JOIN user_embeddings USING (reviewer_id)
