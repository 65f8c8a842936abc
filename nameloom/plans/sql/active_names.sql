-- The names that expire later than 90 days before 2025-07-01.
-- uses: registration_ledger
SELECT labelhash, nullif(label, '') || '.eth' AS name, max(end_time) AS expires_at
FROM registration_ledger
GROUP BY labelhash, label
HAVING expires_at > '2025-04-02 00:00:00+00'
