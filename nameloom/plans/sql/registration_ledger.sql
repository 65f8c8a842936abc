-- Payments and migrations, each with the last known label of its name.
-- uses: payments, unique_events, load_label_dict
SELECT transaction_hash, log_index, labelhash,
       last_value(name IGNORE NULLS) OVER (
           PARTITION BY labelhash ORDER BY block_timestamp, log_index, transaction_hash
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
       ) AS label,
       event, block_timestamp AS start_time,
       CASE WHEN expires < 253402300800 THEN make_timestamptz(expires * 1000000) END AS end_time,
       cost_eth AS cost, base_eth AS base_cost, premium_eth AS premium
FROM (
    FROM payments
    UNION ALL BY NAME
    SELECT transaction_hash, log_index, block_timestamp, subject AS labelhash, label AS name,
           numbers[1] AS expires, 'migrated' AS event, 0 AS cost_eth
    FROM unique_events LEFT JOIN load_label_dict ON labelhash = subject
    WHERE kind = 'name_migrated'
)
WHERE labelhash IS NOT NULL
