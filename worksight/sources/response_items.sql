-- Raw fields of every work on every usable response, under each page id it
-- landed as.
WITH usable AS (
    SELECT *, json_extract(body, '$.message') AS m
    FROM api_pages
    WHERE http_status = 200 AND body IS NOT NULL
      AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
requests AS (SELECT * FROM usable),
items AS (
    SELECT r.page_id, r.harvest_id, r.route, r.update_from, r.request_cursor, r.request_offset,
           i::INTEGER AS item_index,
           json_extract(r.m, '$.items[' || i || ']') AS item
    FROM requests r,
         range((CASE WHEN json_type(r.m, '$.items') = 'ARRAY'
                    THEN json_array_length(r.m, '$.items') ELSE 0 END)::BIGINT) AS t(i)
)
SELECT page_id, item_index,
       json_extract_string(item, '$.DOI') AS doi,
       CASE WHEN json_type(item, '$.title') = 'ARRAY'
            THEN json_extract_string(item, '$.title[*]') END AS title,
       CASE WHEN json_type(item, '$.author') = 'ARRAY'
            THEN json_array_length(item, '$.author')::INTEGER END AS n_authors,
       json_extract_string(item, '$.abstract') AS abstract,
       json_extract_string(item, '$.created."date-time"') AS created_date_time,
       CASE WHEN json_type(item, '$.created."date-parts"') = 'ARRAY'
            THEN from_json(json_extract(item, '$.created."date-parts"'), '[["INTEGER"]]') END
           AS created_date_parts
FROM items
