-- uses: text_rankings
SELECT * FROM text_rankings WHERE rank <= 10
