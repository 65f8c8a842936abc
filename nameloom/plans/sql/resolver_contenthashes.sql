-- Each node's last content hash payload on each resolver.
-- uses: last_events
SELECT address, node, data AS contenthash, last_updated_timestamp, last_updated_block, last_updated_tx
FROM last_events
WHERE kind = 'contenthash_changed'
