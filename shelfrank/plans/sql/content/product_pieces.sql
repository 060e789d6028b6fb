-- The texts of the products that have anything but white space.
SELECT *
FROM (
    SELECT asin, 0 AS part_no, row_no, review_text AS text FROM reviews
    UNION ALL SELECT asin, 1, row_no, summary FROM reviews
)
WHERE asin IS NOT NULL AND text IS NOT NULL
QUALIFY bool_or(regexp_matches(text, '[^\pZ\t-\r\x1c-\x1f\x85]')) OVER (PARTITION BY asin)
