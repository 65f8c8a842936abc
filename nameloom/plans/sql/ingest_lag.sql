-- The blocks between the last refresh and the head of the chain.
-- uses: extract_raw_logs
SELECT *, greatest(head_block - last_processed_block, 0) AS new_blocks
FROM (
    SELECT (SELECT max(block_number) FROM chain_logs WHERE block_timestamp > '2025-06-29 00:00:00+00') AS head_block,
           coalesce(max(block_number), 0) AS last_processed_block
    FROM extract_raw_logs
    WHERE family = 'resolver' AND block_timestamp < '2024-01-01 00:00:00+00'
)
