-- uses: ingest_interactions
WITH gaps AS (
    SELECT *, logged_at > lag(logged_at) OVER (PARTITION BY user_id ORDER BY logged_at) + INTERVAL 30 MINUTE AS opens
    FROM ingest_interactions
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY logged_at) AS session_no FROM gaps
)
SELECT user_id, min(logged_at) AS session_start, max(logged_at) AS session_end, count(*) AS num_interactions,
    count(*) FILTER (interaction_type = 'view') AS num_views,
    count(*) FILTER (interaction_type = 'click') AS num_clicks,
    count(*) FILTER (interaction_type = 'rate') AS num_rates
FROM numbered
GROUP BY user_id, session_no
