-- uses: stratified_split
SELECT row_no, split, user_id, item_id, is_positive AS label
FROM stratified_split JOIN user_embeddings USING (reviewer_id) JOIN item_embeddings USING (asin)
