-- Every HTTP 200 response: whether it parses as one JSON object and, if so,
-- its item count, next cursor and total results.
WITH ok AS (
    SELECT page_id, harvest_id, body,
           coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false) AS parsed
    FROM api_pages
    WHERE http_status = 200
)
SELECT page_id, harvest_id, parsed,
       CASE WHEN parsed THEN (CASE WHEN json_type(body, '$.message.items') = 'ARRAY'
                                   THEN json_array_length(body, '$.message.items') ELSE 0 END)::INTEGER
       END AS n_items,
       CASE WHEN parsed THEN json_extract_string(body, '$.message."next-cursor"') END AS next_cursor,
       CASE WHEN parsed THEN TRY_CAST(json_extract(body, '$.message."total-results"') AS BIGINT) END
           AS total_results
FROM ok
