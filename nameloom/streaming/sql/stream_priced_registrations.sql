-- Registrations and renewals in dollars at the time of their block.
-- uses: payments, closing_prices
SELECT transaction_hash, log_index, kind, labelhash, name, block_timestamp, cost_eth, eth_usd_rate,
       cost_eth * eth_usd_rate AS cost_usd
FROM payments ASOF LEFT JOIN closing_prices ON block_timestamp >= priced_at
WHERE labelhash IS NOT NULL
