SELECT user_id, item_id,
    round(1 / (1 + exp(-(
        list_inner_product(u.mf_vec::DOUBLE[], i.mf_vec::DOUBLE[]) + u.mf_bias + i.mf_bias
        + (SELECT bias[1] FROM model_layers WHERE layer_name = 'mf.global')
    ))), 9) AS score
FROM user_embeddings u, item_embeddings i
