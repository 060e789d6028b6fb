-- uses: score_mf
WITH ends AS (
    SELECT min(score) - 0.5 * (min(score) = max(score))::INT AS lo,
        max(score) + 0.5 * (min(score) = max(score))::INT AS hi
    FROM score_mf HAVING count(*) > 0
), binned AS (
    SELECT least(floor(round(50 * (score - lo) / (hi - lo), 9)), 49) AS bin, count(*) AS n
    FROM score_mf, ends GROUP BY ALL
)
SELECT bin::INT AS bin, lo + bin * (hi - lo) / 50 AS bin_low, lo + (bin + 1) * (hi - lo) / 50 AS bin_high,
    coalesce(n, 0) AS num_rows
FROM (SELECT *, unnest(range(50)) AS bin FROM ends) LEFT JOIN binned USING (bin)
