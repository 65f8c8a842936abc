-- The price of ETH after every trade in the price pool.
SELECT DISTINCT block_number, log_index, block_timestamp,
       1e12 * try_cast(reserve0 AS DOUBLE) / try_cast(reserve1 AS DOUBLE) AS ether_price
FROM pool_syncs
WHERE contract_address = '0xaad53b15bc1b05de939ab969deb21e694dac135a'
  AND regexp_full_match(reserve0, '[0-9]{1,38}') AND ltrim(reserve0, '0') <> ''
  AND regexp_full_match(reserve1, '[0-9]{1,38}') AND ltrim(reserve1, '0') <> ''
