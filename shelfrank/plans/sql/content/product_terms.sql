-- uses: product_pieces
WITH runs AS (
    SELECT asin, part_no, row_no, unnest(found) AS term, generate_subscripts(found, 1) AS place
    FROM (SELECT *, regexp_extract_all(lower(text), '[\pL\pN_]{2,}') AS found FROM product_pieces)
)
SELECT * FROM runs WHERE term NOT IN (SELECT word FROM stop_words)
