-- The payments that still reached a name's old address in the 30 days after it moved, or until it came back.
-- uses: address_history
WITH moves AS (
    SELECT node, version_no, addr AS old_addr, valid_to AS left_at,
           lead(valid_from) OVER (PARTITION BY node, addr ORDER BY version_no) AS back_at
    FROM address_history
    WHERE valid_to IS DISTINCT FROM valid_from
)
SELECT node, version_no, old_addr, left_at, count(*) AS payments, count(DISTINCT from_address) AS payers,
       sum(value_wei::DOUBLE) / 1e18 AS received_eth, min(block_timestamp) AS first_paid_at,
       max(block_timestamp) AS last_paid_at
FROM moves JOIN chain_txs ON to_address = old_addr
WHERE value_wei > 0 AND block_timestamp >= left_at AND block_timestamp < least(back_at, left_at + INTERVAL 720 HOURS)
GROUP BY ALL
