-- Per harvest: usable requests (one response each) and the works they delivered.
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
harvests AS (
    SELECT harvest_id, min(route) AS route, min(update_from) AS update_from
    FROM api_pages GROUP BY harvest_id
),
counts AS (
    SELECT harvest_id, count(*) AS n_pages,
           sum(CASE WHEN json_type(m, '$.items') = 'ARRAY' THEN json_array_length(m, '$.items') ELSE 0 END)
               AS n_items
    FROM requests GROUP BY harvest_id
)
SELECT h.harvest_id, h.route, h.update_from,
       coalesce(c.n_pages, 0)::BIGINT AS n_pages,
       coalesce(c.n_items, 0)::BIGINT AS n_items
FROM harvests h LEFT JOIN counts c USING (harvest_id)
