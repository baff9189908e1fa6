-- Raw fields of every work in the readable '*.json' dump files.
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
),
items AS (
    SELECT c.path, i::INTEGER AS item_index, json_extract(c.text, '$.items[' || i || ']') AS item
    FROM checked c, range(json_array_length(c.text, '$.items')::BIGINT) AS t(i)
    WHERE c.readable
)
SELECT path AS source_file, item_index,
       json_extract_string(item, '$.DOI') AS doi,
       CASE WHEN json_type(item, '$.title') = 'ARRAY'
            THEN json_extract_string(item, '$.title[*]') END AS title,
       CASE WHEN json_type(item, '$.author') = 'ARRAY'
            THEN json_array_length(item, '$.author')::INTEGER END AS n_authors,
       json_extract_string(item, '$.abstract') AS abstract,
       json_extract_string(item, '$.created."date-time"') AS created_date_time
FROM items
