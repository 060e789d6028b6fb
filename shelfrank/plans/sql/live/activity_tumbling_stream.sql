-- uses: ingest_interactions
SELECT date_trunc('hour', logged_at) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
    interaction_type, count(*) AS num_interactions, count(DISTINCT user_id) AS num_users
FROM ingest_interactions
GROUP BY window_start, interaction_type
