-- Gas fees per month and contract family.
-- uses: contract_interactions, closing_prices
SELECT date_trunc('month', timezone('UTC', block_timestamp))::DATE AS month, family, count(*) AS tx_count,
       count(DISTINCT from_address) AS senders, count(*) - count(eth_usd_rate) AS unpriced,
       coalesce(sum(gas_used::HUGEINT * gas_price / 1e18), 0) AS fee_eth,
       coalesce(sum(gas_used::HUGEINT * gas_price / 1e18 * eth_usd_rate), 0) AS fee_usd
FROM contract_interactions ASOF LEFT JOIN closing_prices ON block_timestamp >= priced_at
GROUP BY ALL
