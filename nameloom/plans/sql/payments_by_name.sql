-- The payments that reached each name's address while the name pointed to it.
-- uses: address_history
SELECT node, count(*) AS payments, count(DISTINCT from_address) AS payers,
       sum(value_wei::DOUBLE) / 1e18 AS received_eth, min(block_timestamp) AS first_paid_at,
       max(block_timestamp) AS last_paid_at
FROM address_history JOIN chain_txs ON to_address = addr
WHERE value_wei > 0 AND block_timestamp >= valid_from AND (valid_to IS NULL OR block_timestamp < valid_to)
GROUP BY node
