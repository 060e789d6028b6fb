-- uses: layer_units
WITH inputs AS MATERIALIZED (
    SELECT user_id, item_id, (u.deepfm_vec || i.deepfm_vec)::DOUBLE[] AS x,
        list_inner_product(u.deepfm_vec::DOUBLE[], i.deepfm_vec::DOUBLE[]) + u.deepfm_bias + i.deepfm_bias
            + (SELECT b FROM layer_units WHERE layer_name = 'deepfm.global') AS shallow
    FROM user_embeddings u, item_embeddings i
), hidden1 AS (
    SELECT user_id, item_id, shallow, list(
        greatest(gamma * (list_inner_product(w, x) + b - mean) / sqrt(variance + 0.00001) + beta, 0) ORDER BY unit
    ) AS x
    FROM inputs, layer_units WHERE layer_name = 'deepfm.hidden1' GROUP BY ALL
), hidden2 AS (
    SELECT user_id, item_id, shallow, list(
        greatest(gamma * (list_inner_product(w, x) + b - mean) / sqrt(variance + 0.00001) + beta, 0) ORDER BY unit
    ) AS x
    FROM hidden1, layer_units WHERE layer_name = 'deepfm.hidden2' GROUP BY ALL
)
SELECT user_id, item_id, round(1 / (1 + exp(-(list_inner_product(w, x) + b + shallow))), 9) AS score
FROM hidden2, layer_units
WHERE layer_name = 'deepfm.output'
