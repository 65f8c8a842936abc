-- The registry's events with their fields.
-- uses: log_payloads
SELECT transaction_hash, log_index, block_number, block_timestamp, block_hash, address, kind,
       topics[2] AS node,
       CASE WHEN kind = 'new_owner' THEN topics[3] END AS label,
       CASE WHEN kind IN ('new_owner', 'registry_transfer') THEN first_address END AS owner,
       CASE WHEN kind = 'new_resolver' THEN first_address END AS resolver,
       CASE WHEN kind = 'new_ttl' THEN numbers[1] END AS ttl
FROM log_payloads
WHERE family = 'registry' AND kind IS NOT NULL
