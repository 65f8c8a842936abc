-- Each node's last resolver, over all registry contracts.
-- uses: last_events
SELECT node, first_address AS resolver, last_updated_timestamp, last_updated_block, last_updated_tx
FROM last_events
WHERE kind = 'new_resolver'
QUALIFY row_number() OVER (PARTITION BY node ORDER BY place DESC) = 1
