-- uses: accepted_uploads
SELECT upload_id, timestamp_upload, ip_address, receiver, timestamp_event,
       split_part(file_name, '_', 2)[2:]::DOUBLE AS gain,
       [try_cast(regexp_extract(line[3], '^ *(-?\d+(\.\d+)?) *$', 1) AS DOUBLE) FOR line IN lines] AS freq,
       [try_cast(regexp_extract(line[7], '^ *(-?\d+(\.\d+)?) *$', 1) AS DOUBLE) FOR line IN lines] AS power
FROM (
    -- As text, a blob shows its line breaks as \x0D and \x0A.
    SELECT *, [
        string_split(line, ',') FOR line IN regexp_split_to_array(coalesce(content::VARCHAR, ''), '(\\x0D)?\\x0A')
        IF line <> ''
    ] AS lines
    FROM accepted_uploads WHERE kind = 'measurement'
)
