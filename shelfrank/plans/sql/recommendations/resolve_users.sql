WITH mapped AS (
    SELECT DISTINCT user_id,
        CASE WHEN user_id >= n THEN 0 ELSE user_id END AS zero_user_id,
        (CASE WHEN user_id >= n THEN user_id % n ELSE user_id END)::BIGINT AS modulo_user_id
    FROM rec_requests, (SELECT greatest(max(user_id)::HUGEINT + 1, 1) AS n FROM user_embeddings)
    WHERE user_id IS NOT NULL
)
SELECT user_id, user_id IN (SELECT user_id FROM user_embeddings) AS known, zero_user_id, modulo_user_id,
    modulo_user_id IN (SELECT user_id FROM user_embeddings) AS modulo_known
FROM mapped
