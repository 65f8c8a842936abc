-- The last event of each kind per contract and node.
-- uses: unique_events
SELECT *, subject AS node, block_timestamp AS last_updated_timestamp, block_number AS last_updated_block,
       transaction_hash AS last_updated_tx
FROM unique_events
WHERE subject IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, address, subject ORDER BY place DESC) = 1
