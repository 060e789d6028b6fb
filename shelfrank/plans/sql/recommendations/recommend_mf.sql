-- uses: mf_rankings
SELECT * FROM mf_rankings WHERE rank <= 10
