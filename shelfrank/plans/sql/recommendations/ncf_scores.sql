-- uses: layer_units
WITH inputs AS MATERIALIZED (
    SELECT user_id, item_id, (u.ncf_mlp_vec || i.ncf_mlp_vec)::DOUBLE[] AS x FROM user_embeddings u, item_embeddings i
), hidden1 AS (
    SELECT user_id, item_id, list(greatest(list_inner_product(w, x) + b, 0) ORDER BY unit) AS x
    FROM inputs, layer_units WHERE layer_name = 'ncf.hidden1' GROUP BY ALL
), hidden2 AS (
    SELECT user_id, item_id, list(greatest(list_inner_product(w, x) + b, 0) ORDER BY unit) AS x
    FROM hidden1, layer_units WHERE layer_name = 'ncf.hidden2' GROUP BY ALL
), hidden3 AS (
    SELECT user_id, item_id, list(greatest(list_inner_product(w, x) + b, 0) ORDER BY unit) AS x
    FROM hidden2, layer_units WHERE layer_name = 'ncf.hidden3' GROUP BY ALL
), joined AS (
    SELECT user_id, item_id, [p[1]::DOUBLE * p[2] FOR p IN list_zip(u.ncf_gmf_vec, i.ncf_gmf_vec)] || x AS x
    FROM hidden3 JOIN user_embeddings u USING (user_id) JOIN item_embeddings i USING (item_id)
)
SELECT user_id, item_id, round(1 / (1 + exp(-(list_inner_product(w, x) + b))), 9) AS score
FROM joined, layer_units
WHERE layer_name = 'ncf.output'
