-- uses: recommend_hybrid_minmax, recommend_popular
WITH liked AS (
    SELECT DISTINCT user_id, asin, 1 AS hit
    FROM stratified_split JOIN user_embeddings USING (reviewer_id)
    WHERE split = 'test' AND overall >= 4 AND asin IS NOT NULL
), judged AS (
    SELECT user_id, relevant, list_sum([1 / log2(r + 1) FOR r IN generate_series(1, least(relevant, 10))]) AS ideal
    FROM (SELECT user_id, count(*) AS relevant FROM liked GROUP BY user_id)
), lists AS (
    SELECT 'mf' AS method, user_id, rank, asin FROM mf_rankings
    UNION ALL SELECT 'text', user_id, rank, asin FROM user_text_rankings
    UNION ALL SELECT 'hybrid_minmax', user_id, rank, asin FROM recommend_hybrid_minmax
    UNION ALL SELECT 'popular', user_id, rank, asin FROM recommend_popular JOIN user_embeddings USING (reviewer_id)
), marked AS (
    SELECT * FROM lists JOIN judged USING (user_id) LEFT JOIN liked USING (user_id, asin) WHERE rank <= 10
)
SELECT method, n AS num_users,
    count(hit) / 10 / nullif(n, 0) AS precision_at_10,
    coalesce(sum(hit / relevant), 0) / nullif(n, 0) AS recall_at_10,
    coalesce(sum(hit / log2(rank + 1) / ideal), 0) / nullif(n, 0) AS ndcg_at_10,
    count(DISTINCT asin) AS products_listed
FROM (SELECT unnest(['mf', 'text', 'hybrid_minmax', 'popular']) AS method, count(*) AS n FROM judged)
LEFT JOIN marked USING (method)
GROUP BY method, n
