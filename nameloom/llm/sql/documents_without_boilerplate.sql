WITH lines AS (
    SELECT doc_id, source, position, line, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split (line, position)
),
common AS (
    SELECT source, bare, true AS goes
    FROM lines
    WHERE bare != ''
    GROUP BY source, bare
    HAVING count(DISTINCT doc_id) >= 3
        AND count(DISTINCT doc_id) / (SELECT count(*) FROM documents WHERE source IS NOT DISTINCT FROM lines.source) > 0.02
),
cleaned AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (WHERE goes IS NULL), '') AS text,
        count(goes) AS removed_lines
    FROM lines
    LEFT JOIN common ON lines.source IS NOT DISTINCT FROM common.source AND lines.bare = common.bare
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, CAST(coalesce(removed_lines, 0) AS INTEGER) AS removed_lines
FROM documents
LEFT JOIN cleaned USING (doc_id)
