-- The text records on each node's current resolver that were neither emptied nor wiped.
-- uses: current_texts, registry_resolvers
SELECT texts.node, text_key, resolver, nullif(text_value, '') AS text_value, block_timestamp AS updated_at
FROM current_texts AS texts
JOIN registry_resolvers AS named ON named.node = texts.node AND resolver = address
WHERE (kind = 'text_changed_v3' OR text_value <> '') AND NOT EXISTS (
    FROM unique_events AS wipe
    WHERE wipe.kind = 'version_changed' AND wipe.address = texts.address AND wipe.subject = texts.node
      AND wipe.place > texts.place
)
