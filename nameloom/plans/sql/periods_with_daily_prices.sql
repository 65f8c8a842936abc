-- Registrations and renewals with the feed's price of their day.
-- uses: registration_ledger
SELECT ledger.* EXCLUDE (base_cost, premium), eth_usd AS ether_price, cost * eth_usd AS cost_usd
FROM registration_ledger AS ledger LEFT JOIN daily_prices ON price_date = timezone('UTC', start_time)::DATE
WHERE event <> 'migrated'
