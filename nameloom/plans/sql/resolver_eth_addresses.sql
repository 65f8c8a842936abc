-- Each node's last address on each resolver.
-- uses: last_events
SELECT address, node, first_address AS addr, last_updated_timestamp, last_updated_block, last_updated_tx
FROM last_events
WHERE kind = 'addr_changed'
