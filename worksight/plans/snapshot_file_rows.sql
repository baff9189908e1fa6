-- Flat rows of every readable '*.json' dump file by the snapshot rules, named
-- by the file's stem.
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
SELECT regexp_replace(regexp_extract(path, '[^/]*$'), '\.json$', '') AS source_file,
       coalesce(json_extract_string(item, '$.DOI'), '') AS doi,
       coalesce(json_extract_string(item, '$.title[0]'), '') AS title,
       coalesce(array_to_string(list_transform(
               CASE WHEN json_type(item, '$.author') = 'ARRAY'
                    THEN json_extract(item, '$.author[*]') END,
               lambda a: coalesce(json_extract_string(a, '$.given'), '') || ' ' ||
                    coalesce(json_extract_string(a, '$.family'), '')), ', '), '') AS authors,
       coalesce(trim(regexp_replace(regexp_replace(json_extract_string(item, '$.abstract'), '<jats:[^>]*>', '', 'g'),
                                     '</jats:[^>]*>', '', 'g'),
                      chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '') AS abstract,
       coalesce(regexp_extract(json_extract_string(item, '$.created."date-time"'), '[0-9]{4}-[0-9]{2}-[0-9]{2}'), '') AS creation_date
FROM items
