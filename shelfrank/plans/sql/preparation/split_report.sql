-- uses: stratified_split
SELECT split, count(row_no) AS num_reviews,
    count(row_no) / nullif((SELECT count(*) FROM stratified_split), 0) AS share,
    avg(is_positive) AS positive_rate
FROM (VALUES ('train'), ('val'), ('test')) splits(split) LEFT JOIN stratified_split USING (split)
GROUP BY split
