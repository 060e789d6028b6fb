WITH checked AS (
    SELECT request_id, user_id, coalesce(num_recommendations, 10) AS n, coalesce(rec_method, 'hybrid') AS method,
        CASE
            WHEN user_id IS NULL THEN 'missing_user'
            WHEN n NOT BETWEEN 1 AND 50 THEN 'bad_count'
            WHEN method NOT IN ('ml', 'nlp', 'hybrid') THEN 'bad_method'
        END AS reason
    FROM rec_requests
)
SELECT request_id, user_id, n AS num_recommendations, method AS rec_method, reason IS NULL AS valid, reason
FROM checked
