-- Every tracked log once.
-- uses: extract_raw_logs
SELECT DISTINCT transaction_hash, log_index, family, block_number, block_timestamp, address, data, topics
FROM extract_raw_logs
