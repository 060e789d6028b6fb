WITH embeddings AS (
    SELECT * FROM user_embeddings UNION ALL BY NAME SELECT * FROM item_embeddings
), trainable AS (
    SELECT 'mf' AS model, unnest([mf_bias] || mf_vec) AS x FROM embeddings
    UNION ALL SELECT 'ncf', unnest(ncf_gmf_vec || ncf_mlp_vec) FROM embeddings
    UNION ALL SELECT 'deepfm', unnest([deepfm_bias] || deepfm_vec) FROM embeddings
    UNION ALL
    SELECT split_part(layer_name, '.', 1), unnest(flatten([weights, bias, batch_norm.gamma, batch_norm.beta]))
    FROM model_layers
)
SELECT model, (SELECT count(*) FROM user_embeddings) AS num_users,
    (SELECT count(*) FROM item_embeddings) AS num_items, count(*) AS parameter_count,
    sum(abs(x::DOUBLE)) AS abs_sum
FROM trainable
GROUP BY model
