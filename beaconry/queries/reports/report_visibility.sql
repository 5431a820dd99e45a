-- uses: sender_devices
SELECT src_call, address, if(is_stealth, 'NO', if(NOT is_stealth, 'YES', 'UNKNOWN')) AS visible, software_version,
       expiry_date,
       CASE WHEN days_left <= 1 THEN 'EXPIRED' WHEN days_left <= 30 THEN 'CRITICAL' WHEN days_left <= 180 THEN 'MAJOR'
            WHEN days_left < 360 THEN 'MINOR' WHEN days_left >= 360 THEN 'GOOD' ELSE '' END AS software_state,
       '0x' || hardware_version AS hardware
FROM sender_devices
WHERE is_public AND NOT is_notrack
