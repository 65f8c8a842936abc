-- The smallest text of every well-formed hash.
SELECT '0x' || lower(right(hashed, 64)) AS labelhash, min(text) AS label
FROM preimages
WHERE regexp_full_match(hashed, '(0x)?[0-9a-fA-F]{64}') AND text <> ''
GROUP BY ALL
