-- Every harvested record (usable HTTP 200 responses, one per request by
-- smallest page id) flattened by the daily route's cleaning rules.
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
       coalesce(array_to_string(regexp_extract_all(json_extract_string(item, '$.abstract'), '(?s)<jats:p>(.*?)</jats:p>', 1), chr(10)), '') AS abstract,
       coalesce(CASE
            WHEN regexp_matches(json_extract_string(item, '$.created."date-time"'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2})(?::?([0-9]{2})(?::?([0-9]{2})(?:[.,][0-9]+)?)?)?(?:Z|[+-]([0-9]{2})(?::?([0-9]{2})(?::?[0-9]{2}(?:\.[0-9]+)?)?)?)?)?$')
             AND substr(regexp_extract(json_extract_string(item, '$.created."date-time"'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2})(?::?([0-9]{2})(?::?([0-9]{2})(?:[.,][0-9]+)?)?)?(?:Z|[+-]([0-9]{2})(?::?([0-9]{2})(?::?[0-9]{2}(?:\.[0-9]+)?)?)?)?)?$', 1), 1, 4) <> '0000' AND TRY_CAST(regexp_extract(json_extract_string(item, '$.created."date-time"'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2})(?::?([0-9]{2})(?::?([0-9]{2})(?:[.,][0-9]+)?)?)?(?:Z|[+-]([0-9]{2})(?::?([0-9]{2})(?::?[0-9]{2}(?:\.[0-9]+)?)?)?)?)?$', 1) AS DATE) IS NOT NULL
             AND (regexp_extract(json_extract_string(item, '$.created."date-time"'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2})(?::?([0-9]{2})(?::?([0-9]{2})(?:[.,][0-9]+)?)?)?(?:Z|[+-]([0-9]{2})(?::?([0-9]{2})(?::?[0-9]{2}(?:\.[0-9]+)?)?)?)?)?$', 2) = '' OR TRY_CAST(regexp_extract(json_extract_string(item, '$.created."date-time"'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2})(?::?([0-9]{2})(?::?([0-9]{2})(?:[.,][0-9]+)?)?)?(?:Z|[+-]([0-9]{2})(?::?([0-9]{2})(?::?[0-9]{2}(?:\.[0-9]+)?)?)?)?)?$', 2) AS INTEGER) <= 23) AND (regexp_extract(json_extract_string(item, '$.created."date-time"'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2})(?::?([0-9]{2})(?::?([0-9]{2})(?:[.,][0-9]+)?)?)?(?:Z|[+-]([0-9]{2})(?::?([0-9]{2})(?::?[0-9]{2}(?:\.[0-9]+)?)?)?)?)?$', 3) = '' OR TRY_CAST(regexp_extract(json_extract_string(item, '$.created."date-time"'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2})(?::?([0-9]{2})(?::?([0-9]{2})(?:[.,][0-9]+)?)?)?(?:Z|[+-]([0-9]{2})(?::?([0-9]{2})(?::?[0-9]{2}(?:\.[0-9]+)?)?)?)?)?$', 3) AS INTEGER) <= 59) AND (regexp_extract(json_extract_string(item, '$.created."date-time"'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2})(?::?([0-9]{2})(?::?([0-9]{2})(?:[.,][0-9]+)?)?)?(?:Z|[+-]([0-9]{2})(?::?([0-9]{2})(?::?[0-9]{2}(?:\.[0-9]+)?)?)?)?)?$', 4) = '' OR TRY_CAST(regexp_extract(json_extract_string(item, '$.created."date-time"'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2})(?::?([0-9]{2})(?::?([0-9]{2})(?:[.,][0-9]+)?)?)?(?:Z|[+-]([0-9]{2})(?::?([0-9]{2})(?::?[0-9]{2}(?:\.[0-9]+)?)?)?)?)?$', 4) AS INTEGER) <= 59) AND (regexp_extract(json_extract_string(item, '$.created."date-time"'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2})(?::?([0-9]{2})(?::?([0-9]{2})(?:[.,][0-9]+)?)?)?(?:Z|[+-]([0-9]{2})(?::?([0-9]{2})(?::?[0-9]{2}(?:\.[0-9]+)?)?)?)?)?$', 5) = '' OR TRY_CAST(regexp_extract(json_extract_string(item, '$.created."date-time"'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2})(?::?([0-9]{2})(?::?([0-9]{2})(?:[.,][0-9]+)?)?)?(?:Z|[+-]([0-9]{2})(?::?([0-9]{2})(?::?[0-9]{2}(?:\.[0-9]+)?)?)?)?)?$', 5) AS INTEGER) <= 23) AND (regexp_extract(json_extract_string(item, '$.created."date-time"'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2})(?::?([0-9]{2})(?::?([0-9]{2})(?:[.,][0-9]+)?)?)?(?:Z|[+-]([0-9]{2})(?::?([0-9]{2})(?::?[0-9]{2}(?:\.[0-9]+)?)?)?)?)?$', 6) = '' OR TRY_CAST(regexp_extract(json_extract_string(item, '$.created."date-time"'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2})(?::?([0-9]{2})(?::?([0-9]{2})(?:[.,][0-9]+)?)?)?(?:Z|[+-]([0-9]{2})(?::?([0-9]{2})(?::?[0-9]{2}(?:\.[0-9]+)?)?)?)?)?$', 6) AS INTEGER) <= 59)
            THEN regexp_extract(json_extract_string(item, '$.created."date-time"'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2})(?::?([0-9]{2})(?::?([0-9]{2})(?:[.,][0-9]+)?)?)?(?:Z|[+-]([0-9]{2})(?::?([0-9]{2})(?::?[0-9]{2}(?:\.[0-9]+)?)?)?)?)?$', 1) END, '') AS creation_date
FROM items
