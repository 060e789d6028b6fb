-- uses: score_mf
SELECT label, count(*) AS num_rows, min(score) AS min_score, quantile_cont(score, 0.25) AS q1_score,
    quantile_cont(score, 0.5) AS median_score, quantile_cont(score, 0.75) AS q3_score, max(score) AS max_score
FROM score_mf
GROUP BY label
