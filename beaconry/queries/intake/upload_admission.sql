-- uses: receivers_latest
WITH RECURSIVE named AS MATERIALIZED (
    SELECT upload_id, kind, file_name, ip_address, epoch_us(timestamp_upload) AS moment,
           row_number() OVER (ORDER BY timestamp_upload, upload_id) AS n,
           if(regexp_full_match(file_name, '[A-Za-z][A-Za-z0-9]{2,8}_' || CASE kind
                  WHEN 'measurement' THEN 'g((\d*\.)?\d+|\d+\.)_\d+sec\.csv'
                  WHEN 'screenshot' THEN '\d+\.\d+MHz_\d+\.\d+Msps_\d+sec\.(jpg|png)' END),
              split_part(file_name, '_', 1), NULL) AS receiver,
           receiver IN (SELECT src_call FROM receivers_latest) AS is_known
    FROM uploads
), one_by_one AS (
    SELECT 0::BIGINT AS n, '' AS verdict, []::STRUCT(ip VARCHAR, station VARCHAR, ends BIGINT)[] AS counted
    UNION ALL
    SELECT n, verdict, if(verdict = 'accepted' AND kind = 'measurement', list_append(live, entry), live)
    FROM (
        SELECT *, CASE WHEN coalesce(file_name, '') = '' THEN 'missing_file'
                       WHEN receiver IS NULL THEN 'bad_name'
                       WHEN len([c FOR c IN live IF c.ip = ip_address]) >= 10 THEN 'ip_limit'
                       WHEN len([c FOR c IN live IF c.station = receiver]) >= 5 THEN 'receiver_limit'
                       WHEN NOT is_known THEN 'unknown_receiver'
                       ELSE 'accepted' END AS verdict,
               {'ip': ip_address, 'station': receiver, 'ends': moment + 86400000000} AS entry
        FROM (SELECT u.*, [c FOR c IN counted IF c.ends >= moment] AS live FROM one_by_one o JOIN named u
            ON u.n = o.n + 1)
    )
)
SELECT upload_id, receiver, verdict FROM named JOIN one_by_one USING (n)
