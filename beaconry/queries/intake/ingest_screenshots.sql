-- uses: accepted_uploads
SELECT upload_id, timestamp_upload, ip_address, receiver, timestamp_event, 0::DOUBLE AS gain,
       octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM accepted_uploads
WHERE kind = 'screenshot'
