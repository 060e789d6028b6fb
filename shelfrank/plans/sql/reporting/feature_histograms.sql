-- uses: review_features
WITH points AS (
    SELECT 'review_word_count' AS feature, review_word_count::DOUBLE AS x FROM review_features
    UNION ALL SELECT 'helpfulness_ratio', helpfulness_ratio FROM review_features
    UNION ALL SELECT 'engagement_score', engagement_score FROM review_features WHERE engagement_score IS NOT NULL
), ranges AS (
    SELECT feature, min(x) - 0.5 * (min(x) = max(x))::INT AS lo, max(x) + 0.5 * (min(x) = max(x))::INT AS hi
    FROM points GROUP BY feature
), binned AS (
    SELECT feature, least(floor(round(50 * (x - lo) / (hi - lo), 9)), 49) AS bin, count(*) AS n
    FROM points JOIN ranges USING (feature) GROUP BY ALL
)
SELECT feature, bin::INT AS bin, lo + bin * (hi - lo) / 50 AS bin_low,
    lo + (bin + 1) * (hi - lo) / 50 AS bin_high, coalesce(n, 0) AS num_reviews
FROM (SELECT *, unnest(range(50)) AS bin FROM ranges) LEFT JOIN binned USING (feature, bin)
