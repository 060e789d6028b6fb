-- uses: stratified_split
SELECT * FROM stratified_split WHERE split = 'train'
