-- The addresses that each node resolved to over time: after every event, the last one written on its resolver.
-- uses: unique_events
WITH steps AS (
    SELECT subject AS node, kind, address, first_address, block_timestamp,
           row_number() OVER (PARTITION BY subject ORDER BY place) AS step
    FROM unique_events
    WHERE kind IN ('new_resolver', 'addr_changed') AND subject IS NOT NULL
), shown AS (
    SELECT steps.*, nullif(written.first_address, '0x' || repeat('0', 40)) AS addr
    FROM steps
    ASOF LEFT JOIN (FROM steps WHERE kind = 'new_resolver') AS named
        ON named.node = steps.node AND steps.step >= named.step
    ASOF LEFT JOIN (FROM steps WHERE kind = 'addr_changed') AS written
        ON written.node = steps.node AND written.address = named.first_address AND steps.step >= written.step
), changes AS (
    FROM shown QUALIFY addr IS DISTINCT FROM lag(addr) OVER (PARTITION BY node ORDER BY step)
)
SELECT node, row_number() OVER in_order AS version_no, addr, kind AS cause, block_timestamp AS valid_from,
       lead(block_timestamp) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY node ORDER BY step)
