-- Runs of three or more registrations by one owner with no pause of over an hour.
-- uses: payments
WITH paused AS (
    SELECT *, epoch(block_timestamp) - lag(epoch(block_timestamp)) OVER history AS pause
    FROM payments
    WHERE event = 'registered' AND owner IS NOT NULL
    WINDOW history AS (PARTITION BY owner ORDER BY block_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 3600) OVER (PARTITION BY owner ORDER BY block_timestamp) AS burst
    FROM paused
)
SELECT owner, min(block_timestamp) AS started_at, max(block_timestamp) AS ended_at, count(*) AS registrations,
       coalesce(sum(cost_eth), 0) AS cost_eth
FROM numbered
GROUP BY owner, burst
HAVING registrations >= 3
