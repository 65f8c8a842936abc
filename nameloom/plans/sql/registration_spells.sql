-- Each opening with the renewals up to the next one.
-- uses: registration_ledger
SELECT labelhash, spell_no, min(event) FILTER (event <> 'renewed') AS opened_by,
       min(start_time) AS started_at, min(end_time) FILTER (event <> 'renewed') AS first_end_time,
       max(end_time) AS last_end_time, count(*) FILTER (event = 'renewed') AS renewals,
       coalesce(sum(cost), 0) AS total_cost
FROM (
    SELECT *, count(*) FILTER (event <> 'renewed') OVER history AS spell_no
    FROM registration_ledger
    WINDOW history AS (PARTITION BY labelhash ORDER BY start_time, log_index, transaction_hash)
)
WHERE spell_no > 0
GROUP BY labelhash, spell_no
