-- Per route and hour of fetch time: responses, failures, and the requests first
-- answered in that hour with the works they delivered.
WITH pages AS (
    SELECT *, date_trunc('hour', fetched_at) AS hour,
           http_status = 200 AND body IS NOT NULL
               AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS usable
    FROM api_pages
),
answered AS (
    SELECT route, hour, count(*) AS n_pages,
           sum(CASE WHEN json_type(body, '$.message.items') = 'ARRAY'
                    THEN json_array_length(body, '$.message.items') ELSE 0 END) AS n_works
    FROM (
        SELECT *, row_number() OVER (PARTITION BY route, harvest_id, request_cursor, request_offset
                                     ORDER BY fetched_at, page_id) AS place
        FROM pages WHERE usable
    )
    WHERE place = 1
    GROUP BY route, hour
),
responses AS (
    SELECT route, hour, count(*) AS n_responses, count(*) FILTER (NOT usable) AS n_failed,
           count(*) FILTER (http_status = 429) AS n_rate_limited
    FROM pages GROUP BY route, hour
)
SELECT route, hour, n_responses, n_failed, n_rate_limited,
       coalesce(n_pages, 0)::BIGINT AS n_pages, coalesce(n_works, 0)::BIGINT AS n_works
FROM responses LEFT JOIN answered USING (route, hour)
