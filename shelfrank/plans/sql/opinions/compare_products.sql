-- uses: product_sentiment
SELECT list_id, place::INT AS position, product_sentiment.*
FROM (SELECT list_id, unnest(asins) AS asin, generate_subscripts(asins, 1) AS place FROM comparison_lists)
JOIN product_sentiment USING (asin)
