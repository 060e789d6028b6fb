-- uses: user_profiles
SELECT user_id, ((place - 1) // 1000)::INT AS page, list(asin ORDER BY place) AS reviewed_asins
FROM user_profiles, unnest(reviewed_asins) WITH ORDINALITY history(asin, place)
GROUP BY ALL
