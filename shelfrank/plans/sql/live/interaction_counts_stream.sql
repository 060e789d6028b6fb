-- uses: ingest_interactions
SELECT interaction_type, count(*) AS num_interactions, (sum(count(*)) OVER ())::BIGINT AS interactions_logged
FROM ingest_interactions
GROUP BY interaction_type
