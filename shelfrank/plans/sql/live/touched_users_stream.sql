-- uses: ingest_interactions
SELECT user_id, count(*) AS num_interactions, min(logged_at) AS first_at, max(logged_at) AS last_at,
    last(item_id ORDER BY logged_at, message_id) AS last_item_id
FROM ingest_interactions
GROUP BY user_id
