-- The logs of the tracked contracts from their start times on.
SELECT family, block_hash, block_number, block_timestamp, transaction_hash, transaction_index, log_index,
       address, data, topics
FROM chain_logs JOIN tracked_contracts USING (address)
WHERE block_timestamp >= start_time
