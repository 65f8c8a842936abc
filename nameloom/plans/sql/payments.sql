-- Every registration and renewal once, with amounts in ETH.
-- uses: decode_controller_events
SELECT DISTINCT transaction_hash, log_index, kind, labelhash, name, owner, block_timestamp, expires,
       CASE WHEN kind = 'controller_renewed' THEN 'renewed' ELSE 'registered' END AS event,
       cost::DOUBLE / 1e18 AS cost_eth,
       CASE WHEN event = 'renewed' THEN cost_eth ELSE base_cost::DOUBLE / 1e18 END AS base_eth,
       CASE WHEN event = 'renewed' THEN 0 ELSE premium::DOUBLE / 1e18 END AS premium_eth
FROM decode_controller_events
