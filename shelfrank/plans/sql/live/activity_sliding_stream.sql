-- uses: ingest_interactions
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, interaction_type, count(*) AS num_interactions
FROM (
    SELECT time_bucket(INTERVAL 15 MINUTE, logged_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
        interaction_type
    FROM ingest_interactions
)
GROUP BY window_start, interaction_type
