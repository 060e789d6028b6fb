-- uses: stratified_split, review_features, dense_ids
SELECT row_no, split, clean.reviewer_id, clean.asin, users.idx AS user_idx, items.idx AS item_idx,
    clean.overall, helpful_yes, total_vote, day_diff, features.* EXCLUDE (row_no)
FROM clean_reviews clean
JOIN stratified_split USING (row_no)
JOIN review_features features USING (row_no)
JOIN dense_ids users ON users.kind = 'user' AND users.natural_key IS NOT DISTINCT FROM clean.reviewer_id
JOIN dense_ids items ON items.kind = 'item' AND items.natural_key IS NOT DISTINCT FROM clean.asin
