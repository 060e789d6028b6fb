-- uses: dense_ids, product_catalog, ingest_interactions
SELECT (SELECT coalesce(max(idx) + 1, 0) FROM dense_ids WHERE kind = 'user') AS total_users,
    (SELECT coalesce(max(idx) + 1, 0) FROM dense_ids WHERE kind = 'item') AS total_items,
    (SELECT count(*) FROM train_reviews) AS total_reviews,
    (SELECT count(*) FROM product_catalog) AS available_items,
    (SELECT count(*) FROM ingest_interactions) AS interactions_logged
