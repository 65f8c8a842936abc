-- The value of each text record after its last write.
-- uses: unique_events
SELECT address, subject AS node, replace(texts[1], chr(0), '') AS text_key, kind, place, block_timestamp,
       CASE kind WHEN 'text_changed_v3' THEN '' ELSE replace(texts[2], chr(0), '') END AS text_value
FROM unique_events
WHERE kind IN ('text_changed_v3', 'text_changed_v4') AND node IS NOT NULL AND text_key <> ''
QUALIFY row_number() OVER (PARTITION BY address, node, text_key ORDER BY place DESC) = 1
    AND text_value IS NOT NULL
