-- uses: senders_latest, sender_identity, load_ddb, load_opensky, load_weglide, load_flarmnet, load_lookups
SELECT src_call, printf('%06X', s.address) AS hex_address,
       if(s.address_type BETWEEN 1 AND 3, ['ICAO', 'FLARM', 'OGN'][s.address_type], '?') AS address_issuer, privacy,
       d.registration AS ddb_registration, d.cn AS ddb_cn, d.model AS ddb_model,
       o.registration AS opensky_registration, o.manufacturer AS opensky_manufacturer, o.model AS opensky_model,
       w.registration AS weglide_registration, w.cn AS weglide_cn, w.model AS weglide_model,
       w.valid_until AS weglide_valid_until, w.pilot AS weglide_pilot,
       f.registration AS flarmnet_registration, f.cn AS flarmnet_cn, f.model AS flarmnet_model,
       f.radio AS flarmnet_radio,
       h.devtype AS hardware_devtype, h.manufacturer AS hardware_manufacturer, h.model AS hardware_model
FROM senders_latest s
JOIN sender_identity USING (src_call)
LEFT JOIN load_ddb d USING (address)
LEFT JOIN load_opensky o USING (address)
LEFT JOIN load_weglide w USING (address)
LEFT JOIN load_flarmnet f USING (address)
LEFT JOIN load_lookups h ON h.hwver = s.hardware_version
