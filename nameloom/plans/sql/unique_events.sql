-- Every event once, with its first indexed field, a node or a label hash, as its subject.
-- uses: log_payloads
SELECT DISTINCT ON (transaction_hash, log_index) *, topics[2] AS subject
FROM log_payloads
WHERE kind IS NOT NULL
