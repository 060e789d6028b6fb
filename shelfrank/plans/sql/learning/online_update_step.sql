-- uses: ingest_interactions
WITH examples AS (
    SELECT user_id, item_id, u.mf_bias::DOUBLE AS user_bias, i.mf_bias::DOUBLE AS item_bias,
        u.mf_vec::DOUBLE[] AS user_vec, i.mf_vec::DOUBLE[] AS item_vec, bias[1]::DOUBLE AS global_bias,
        1 / (1 + exp(-(list_inner_product(user_vec, item_vec) + user_bias + item_bias + global_bias)))
            - (rating >= 4)::INT AS error
    FROM ingest_interactions
    JOIN user_embeddings u USING (user_id)
    JOIN item_embeddings i USING (item_id)
    JOIN model_layers ON layer_name = 'mf.global'
    WHERE interaction_type = 'rate' AND rating BETWEEN 1 AND 5 AND NOT isnan(rating)
), touches AS (
    SELECT 'user' AS kind, user_id AS id, error, [user_bias] || user_vec AS olds, [1] || item_vec AS slopes
    FROM examples
    UNION ALL SELECT 'item', item_id, error, [item_bias] || item_vec, [1] || user_vec FROM examples
    UNION ALL SELECT 'global', 0, error, [global_bias], [1] FROM examples
), stepped AS (
    SELECT kind, id, place, count(*) AS num_examples,
        round(weight - 0.0001 * avg(gradient) / (abs(avg(gradient)) + 1e-8), 10) AS new_weight
    FROM (
        SELECT kind, id, generate_subscripts(olds, 1) AS place, unnest(olds) AS weight,
            error * unnest(slopes) AS gradient
        FROM touches
    )
    GROUP BY kind, id, place, weight
)
SELECT kind, id, num_examples, first(new_weight ORDER BY place) AS bias, list(new_weight ORDER BY place)[2:] AS vec
FROM stepped
GROUP BY ALL
