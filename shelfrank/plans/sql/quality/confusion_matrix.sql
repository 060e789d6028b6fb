-- uses: score_mf
SELECT label, predicted, count(row_no) AS num_rows,
    100 * count(row_no) / greatest((SELECT count(*) FROM score_mf), 1) AS percentage
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(label, predicted) LEFT JOIN score_mf USING (label, predicted)
GROUP BY label, predicted
