WITH files AS (
    SELECT file_id, regexp_extract_all(csv_text || chr(10), '((?:"[^"]*"|[^"\n])*?)\r?\n', 1) AS raw_lines,
        [regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1) FOR line IN raw_lines IF line <> ''] AS lines
    FROM review_files
), unquoted AS (
    SELECT file_id, [
        [nullif(CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '') FOR cell IN line]
        FOR line IN lines
    ] AS records
    FROM files
), records AS (
    SELECT file_id, records[1] AS titles, unnest(records[2:]) AS cells FROM unquoted
)
SELECT file_id, titles,
    cells[list_position(titles, 'reviewerID')] AS reviewer_id,
    cells[list_position(titles, 'asin')] AS asin,
    try_cast(regexp_extract(cells[list_position(titles, 'overall')], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS overall,
    cells[list_position(titles, 'reviewText')] AS review_text,
    cells[list_position(titles, 'summary')] AS summary,
    cells[list_position(titles, 'helpful')] AS helpful,
    try_cast(regexp_extract(cells[list_position(titles, 'helpful_yes')], '^-?[0-9]+$') AS INT) AS helpful_yes,
    try_cast(regexp_extract(cells[list_position(titles, 'total_vote')], '^-?[0-9]+$') AS INT) AS total_vote,
    try_cast(regexp_extract(cells[list_position(titles, 'day_diff')], '^-?[0-9]+$') AS INT) AS day_diff,
    try_cast(regexp_extract(cells[list_position(titles, 'unixReviewTime')], '^-?[0-9]+$') AS BIGINT)
        AS unix_review_time
FROM records
WHERE len(cells) <= len(titles)
