-- uses: original_address_1d
SELECT *, ts < TIMESTAMPTZ '2025-05-10 00:00:00Z' AS is_stored FROM original_address_1d
