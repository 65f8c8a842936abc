-- Registration periods with the parties and gas of their transactions.
-- uses: registration_periods
SELECT transaction_hash, log_index, labelhash, label, event, start_time, end_time, cost, eth_usd_rate,
       from_address, to_address, gas_used, gas_price
FROM registration_periods LEFT JOIN chain_txs USING (transaction_hash)
