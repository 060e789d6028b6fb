-- uses: ncf_rankings
SELECT * FROM ncf_rankings WHERE rank <= 10
