-- uses: receivers_latest
SELECT * FROM receivers_latest WHERE version IS NOT NULL AND platform IS NOT NULL
