-- uses: clean_reviews
SELECT row_no,
    row_number() OVER (ORDER BY row_no) - 1 AS synthetic_user,
    (floor(overall) * 1000 + (helpful_yes % 100 + 100) % 100)::BIGINT AS synthetic_item,
    floor(overall * 1000 + (helpful_yes % 100 + 100) % 100)::BIGINT AS fallback_item
FROM clean_reviews
