-- The controllers' events in one layout.
-- uses: log_payloads
SELECT transaction_hash, log_index, block_number, block_timestamp, block_hash, address, kind,
       CASE WHEN kind = 'controller_renewed' THEN 'both' ELSE right(kind, 2) END AS version,
       texts[1] AS name,
       topics[2] AS labelhash,
       CASE WHEN version <> 'both' THEN '0x' || topics[3][27:] END AS owner,
       CASE WHEN version <> 'v4' THEN wei[2]
            WHEN wei[2] <= repeat('9', 38)::HUGEINT - wei[3] THEN wei[2] + wei[3]
       END::DECIMAL(38, 0) AS cost,
       CASE WHEN version = 'v4' THEN wei[2] END::DECIMAL(38, 0) AS base_cost,
       CASE WHEN version = 'v4' THEN wei[3] END::DECIMAL(38, 0) AS premium,
       CASE WHEN version = 'v4' THEN numbers[4] ELSE numbers[3] END AS expires
FROM log_payloads
WHERE family = 'controller' AND kind IS NOT NULL
