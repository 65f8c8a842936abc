-- The stream ends with the same addresses as the batch job.
-- uses: resolver_eth_addresses
SELECT * FROM resolver_eth_addresses
