-- How widely each text key is used.
-- uses: current_texts
SELECT text_key, count(*) AS records, count(DISTINCT node) AS nodes, count(filling) AS filled,
       count(DISTINCT filling) AS distinct_values,
       first(filling ORDER BY filling IS NULL, uses DESC, filling) AS top_value
FROM (
    SELECT *, nullif(text_value, '') AS filling, count(*) OVER (PARTITION BY text_key, text_value) AS uses
    FROM current_texts
)
GROUP BY text_key
