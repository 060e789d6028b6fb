-- uses: clean_review_text
SELECT row_no, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
FROM (SELECT row_no, string_split(cleaned_text, ' ') AS pieces FROM clean_review_text)
