-- uses: records_1d
SELECT * FROM records_1d
