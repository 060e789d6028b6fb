-- uses: export_records
SELECT * EXCLUDE (titles) FROM export_records
