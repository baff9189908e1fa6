-- One HTTP 200 response per request (earliest fetch, then smallest page id)
-- with the number of HTTP 200 responses the request got.
SELECT page_id, harvest_id, route, request_cursor, request_offset, fetched_at, n_copies
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY harvest_id, request_cursor, request_offset
                              ORDER BY fetched_at, page_id) AS rn,
           count(*) OVER (PARTITION BY harvest_id, request_cursor, request_offset) AS n_copies
    FROM api_pages
    WHERE http_status = 200
)
WHERE rn = 1
