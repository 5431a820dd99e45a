SELECT src_call, ts, noise, senders_signal_quality, good_senders_signal_quality
FROM statuses
WHERE dst_call = 'OGNSDR' OR (dst_call = 'APRS' AND starts_with(receiver, 'GLIDERN'))
