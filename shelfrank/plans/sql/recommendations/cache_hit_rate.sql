-- uses: request_cache_hits
SELECT date_trunc('hour', received_at) AS hour, checked.rec_method, count(*) AS num_requests,
    count(*) FILTER (from_cache) AS num_hits, avg(from_cache::INT) AS hit_rate
FROM request_cache_hits JOIN validate_requests checked USING (request_id) JOIN rec_requests USING (request_id)
GROUP BY ALL
