-- Events per day and kind.
-- uses: unique_events
SELECT timezone('UTC', block_timestamp)::DATE AS event_date, kind, count(*) AS event_count,
       min(block_number) AS first_block, max(block_number) AS last_block
FROM unique_events
GROUP BY ALL
