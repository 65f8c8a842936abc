-- Tracked logs with their kind, and their data read as words, numbers, byte contents and texts.
-- uses: extract_raw_logs
WITH classified AS (
    SELECT logs.*, kind, event_name, regexp_extract_all(substr(data, 3), '.{64}')[1:4] AS words,
           {'time': block_timestamp, 'log': log_index, 'tx': transaction_hash} AS place
    FROM extract_raw_logs AS logs
    LEFT JOIN event_catalog AS layouts ON layouts.family = logs.family AND topic0 = topics[1]
), valued AS (
    SELECT *,
           [CASE WHEN w < lpad('4b3b4ca85a86c47a098a224000000000', 64, '0')
                 THEN ('0x' || w[33:48])::UBIGINT * 18446744073709551616 + ('0x' || w[49:])::UBIGINT
            END FOR w IN words] AS wei,
           [try_cast('0x' || w AS BIGINT) FOR w IN words] AS numbers,
           [substr(data, 3 + 2 * try_cast('0x' || w AS INTEGER)::BIGINT) FOR w IN
               [least(w, lpad('3fffffff', 64, '0')) FOR w IN words[1:2]]] AS tails
    FROM classified
), cut AS (
    SELECT *,
           [CASE WHEN try_cast('0x' || t[:64] AS INTEGER) <= (length(t) - 64) / 2
                 THEN substr(t, 65, 2 * ('0x' || t[:64])::BIGINT)
            END FOR t IN tails] AS contents
    FROM valued
)
-- Group 1 of the pattern is a valid UTF-8 character; anything else it matches is one invalid sequence.
SELECT *, '0x' || right(words[1], 40) AS first_address,
       [decode(unhex(array_to_string([coalesce(nullif(valid, ''), 'efbfbd') FOR valid IN regexp_extract_all(c,
           '([0-7].|(?:c[2-9a-f]|d.|e0[ab].|ed[89].|e[1-9a-cef][89ab].'
           || '|(?:f0[9ab].|f[1-3][89ab].|f48.)[89ab].)[89ab].)'
           || '|e0[ab].|ed[89].|e[1-9a-cef][89ab].|(?:f0[9ab].|f[1-3][89ab].|f48.)(?:[89ab].)?|..', 1)], '')))
        FOR c IN contents] AS texts
FROM cut
