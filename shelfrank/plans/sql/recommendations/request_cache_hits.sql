-- uses: validate_requests, ingest_interactions
WITH asked AS (
    SELECT request_id, user_id, received_at, lag(received_at) OVER (
        PARTITION BY user_id, num_recommendations, rec_method ORDER BY received_at, request_id
    ) AS asked_before
    FROM validate_requests JOIN (SELECT request_id, received_at FROM rec_requests) USING (request_id)
    WHERE valid
)
SELECT request_id, user_id, asked_before IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM ingest_interactions acted
    WHERE acted.user_id = asked.user_id AND logged_at > asked_before AND logged_at <= received_at
) AS from_cache
FROM asked
