-- Every harvested record (usable HTTP 200 responses, one per request by
-- smallest page id) flattened by the backfill route's cleaning rules.
WITH usable AS (
    SELECT *, json_extract(body, '$.message') AS m
    FROM api_pages
    WHERE http_status = 200 AND body IS NOT NULL
      AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
requests AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY harvest_id, request_cursor, request_offset ORDER BY page_id) AS rn
        FROM usable
    ) WHERE rn = 1
),
items AS (
    SELECT r.page_id, r.harvest_id, r.route, r.update_from, r.request_cursor, r.request_offset,
           i::INTEGER AS item_index,
           json_extract(r.m, '$.items[' || i || ']') AS item
    FROM requests r,
         range((CASE WHEN json_type(r.m, '$.items') = 'ARRAY'
                    THEN json_array_length(r.m, '$.items') ELSE 0 END)::BIGINT) AS t(i)
)
SELECT page_id, item_index,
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
       coalesce(CASE
            WHEN json_type(json_extract(item, '$.created."date-parts"[0]')) = 'ARRAY' AND json_array_length(json_extract(item, '$.created."date-parts"[0]')) >= 3
             AND TRY_CAST(json_extract(json_extract(item, '$.created."date-parts"[0]'), '$[0]') AS INTEGER) BETWEEN 1 AND 9999 AND TRY_CAST(json_extract(json_extract(item, '$.created."date-parts"[0]'), '$[1]') AS INTEGER) BETWEEN 1 AND 12
             AND TRY_CAST(json_extract(json_extract(item, '$.created."date-parts"[0]'), '$[2]') AS INTEGER) BETWEEN 1 AND 31
             AND TRY_CAST(lpad(TRY_CAST(json_extract(json_extract(item, '$.created."date-parts"[0]'), '$[0]') AS INTEGER)::VARCHAR, 4, '0') || '-' || lpad(TRY_CAST(json_extract(json_extract(item, '$.created."date-parts"[0]'), '$[1]') AS INTEGER)::VARCHAR, 2, '0')
                          || '-' || lpad(TRY_CAST(json_extract(json_extract(item, '$.created."date-parts"[0]'), '$[2]') AS INTEGER)::VARCHAR, 2, '0') AS DATE) IS NOT NULL
            THEN lpad(TRY_CAST(json_extract(json_extract(item, '$.created."date-parts"[0]'), '$[0]') AS INTEGER)::VARCHAR, 4, '0') || '-' || lpad(TRY_CAST(json_extract(json_extract(item, '$.created."date-parts"[0]'), '$[1]') AS INTEGER)::VARCHAR, 2, '0')
                 || '-' || lpad(TRY_CAST(json_extract(json_extract(item, '$.created."date-parts"[0]'), '$[2]') AS INTEGER)::VARCHAR, 2, '0') END, '') AS creation_date
FROM items
