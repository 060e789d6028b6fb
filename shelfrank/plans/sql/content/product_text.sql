-- uses: product_pieces
SELECT asin, ((place - 1) // 1000)::INT AS segment, count(*)::INT AS num_pieces,
    string_agg(text, ' ' ORDER BY place) AS combined_text
FROM (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY part_no, row_no) AS place FROM product_pieces)
GROUP BY ALL
