-- uses: upload_admission
SELECT u.*, receiver, regexp_extract(file_name, '(\d+)sec\.', 1) AS digits,
       CASE WHEN length(digits) <= 10 THEN to_timestamp(digits::BIGINT) END AS timestamp_event
FROM uploads u JOIN upload_admission USING (upload_id)
WHERE verdict = 'accepted'
