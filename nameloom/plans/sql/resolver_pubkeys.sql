-- Each node's last public key on each resolver.
-- uses: last_events
SELECT address, node, words[1] AS pubkey_x, words[2] AS pubkey_y, last_updated_timestamp, last_updated_block,
       last_updated_tx
FROM last_events
WHERE kind = 'pubkey_changed'
