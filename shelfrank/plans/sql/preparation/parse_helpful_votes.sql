WITH checked AS (
    SELECT *,
        coalesce(regexp_full_match(helpful, ' *\[ *([0-9]{1,9} *(, *[0-9]{1,9} *)*)?\] *'), false) AS well_formed,
        CASE WHEN well_formed THEN regexp_extract_all(helpful, '[0-9]+') END AS votes
    FROM reviews
)
SELECT row_no,
    coalesce(helpful_yes, votes[1]::INT, 0) AS helpful_yes,
    coalesce(total_vote, votes[2]::INT, 0) AS total_vote,
    well_formed
FROM checked
