-- uses: statuses_1d
SELECT * FROM statuses_1d WHERE dst_call <> 'OGNSDR' AND NOT (dst_call = 'APRS' AND starts_with(receiver, 'GLIDERN'))
