-- uses: receivers_joined, senders_latest, duplicate_senders, sender_relative_qualities, receiver_relative_qualities
SELECT listing, row_number() OVER (PARTITION BY listing ORDER BY iso2 NULLS LAST, ts, name, original_address) AS seq,
       (seq + 99) // 100 AS page, name, iso2, ts, original_address
FROM (
    SELECT 'receivers_joined' AS listing, src_call AS name, iso2 FROM receivers_joined
    UNION ALL BY NAME SELECT 'senders_latest' AS listing, src_call AS name FROM senders_latest
    UNION ALL BY NAME SELECT 'duplicate_senders' AS listing, src_call AS name, original_address FROM duplicate_senders
    UNION ALL BY NAME SELECT 'sender_relative_qualities' AS listing, src_call AS name, ts FROM sender_relative_qualities
    UNION ALL BY NAME SELECT 'receiver_relative_qualities' AS listing, receiver AS name, ts FROM receiver_relative_qualities
)
