-- uses: train_reviews, synthetic_ids
WITH items AS (
    SELECT 'natural' AS id_mode, asin AS item, split, is_positive AS label FROM stratified_split
    UNION ALL
    SELECT 'synthetic', synthetic_item::VARCHAR, split, is_positive
    FROM stratified_split JOIN synthetic_ids USING (row_no)
), scored AS (
    SELECT id_mode, label, round(coalesce(
        avg(label) FILTER (split = 'train') OVER (PARTITION BY id_mode, item),
        (SELECT avg(is_positive) FROM train_reviews)
    ), 9) AS score
    FROM items
    QUALIFY split = 'test'
), placed AS (
    SELECT *, sum(1 - label) OVER (PARTITION BY id_mode ORDER BY score)
        - sum(1 - label) OVER (PARTITION BY id_mode, score) / 2 AS beaten
    FROM scored
)
SELECT id_mode,
    (SELECT count(DISTINCT [item]) FROM items WHERE id_mode = modes.id_mode AND split = 'train') AS num_items,
    sum(label * beaten) / nullif(sum(label) * sum(1 - label), 0) AS auc
FROM (VALUES ('natural'), ('synthetic')) modes(id_mode) LEFT JOIN placed USING (id_mode)
GROUP BY id_mode
