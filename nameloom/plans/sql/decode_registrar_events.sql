-- The registrar's events with their fields.
-- uses: log_payloads
SELECT transaction_hash, log_index, block_number, block_timestamp, block_hash, address, kind,
       CASE WHEN kind = 'registrar_transfer' THEN topics[4] ELSE topics[2] END AS labelhash,
       CASE WHEN kind IN ('name_migrated', 'registrar_registered') THEN '0x' || topics[3][27:] END AS owner,
       CASE WHEN kind <> 'registrar_transfer' THEN numbers[1] END AS expires,
       CASE WHEN kind = 'registrar_transfer' THEN '0x' || topics[2][27:] END AS from_address,
       CASE WHEN kind = 'registrar_transfer' THEN '0x' || topics[3][27:] END AS to_address
FROM log_payloads
WHERE family = 'registrar' AND kind IS NOT NULL
