-- uses: winning_records
SELECT * FROM winning_records
