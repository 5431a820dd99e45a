-- uses: senders_latest, load_airports
SELECT src_call, a.iso2 AS airport_iso2, a.name AS airport_name
FROM (
    SELECT src_call, (
        SELECT arg_min(p, ((p.lon - s.lon) ** 2 + (p.lat - s.lat) ** 2, line_no))
        FROM load_airports p WHERE s.lon IS NOT NULL
    ) AS a
    FROM senders_latest s WHERE lon IS NOT NULL
)
