-- Wallets ranked by the active names that they hold.
-- uses: active_names
SELECT holder, count(*) AS names, count(*) / sum(count(*)) OVER () AS share,
       rank() OVER (ORDER BY count(*) DESC) AS holder_rank
FROM active_names JOIN (
    SELECT topics[4] AS labelhash, last('0x' || topics[3][27:] ORDER BY place) AS holder
    FROM unique_events
    WHERE kind = 'registrar_transfer'
    GROUP BY 1
) USING (labelhash)
WHERE holder <> '0x' || repeat('0', 40)
GROUP BY holder
