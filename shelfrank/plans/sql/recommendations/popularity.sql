-- uses: product_catalog
SELECT row_number() OVER (ORDER BY num_reviews DESC, round(avg_rating, 9) DESC, asin) AS place, *
FROM product_catalog
