-- The last price tick of every block time.
-- uses: price_ticks
SELECT block_timestamp AS priced_at, last(ether_price ORDER BY block_number, log_index) AS eth_usd_rate
FROM price_ticks
GROUP BY block_timestamp
