-- '*.json' dump files that are not UTF-8, start with a byte-order mark, do not
-- parse as one JSON object, or have no 'items' array.
WITH decoded AS (
    SELECT path, length, try(decode(content)) AS text,
           content[1:3] = '\xEF\xBB\xBF'::BLOB AS bom
    FROM dump_files
    WHERE ends_with(path, '.json')
),
checked AS (
    SELECT *, coalesce(text IS NOT NULL AND NOT bom
                       AND CASE WHEN json_valid(text)
                                THEN json_type(text) = 'OBJECT' AND json_type(text, '$.items') = 'ARRAY'
                                ELSE false END, false) AS readable
    FROM decoded
)
SELECT path, length FROM checked WHERE NOT readable
