-- Each backfill harvest's pages in chain order, following next-cursor from the
-- '*' request through usable responses (smallest page id per request).
WITH RECURSIVE usable AS (
    SELECT *, json_extract(body, '$.message') AS m
    FROM api_pages
    WHERE route = 'backfill' AND http_status = 200 AND body IS NOT NULL
      AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
requests AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY harvest_id, request_cursor, request_offset ORDER BY page_id) AS rn
        FROM usable
    ) WHERE rn = 1
),
nodes AS (
    SELECT harvest_id, request_cursor AS cursor, page_id,
           (CASE WHEN json_type(m, '$.items') = 'ARRAY' THEN json_array_length(m, '$.items') ELSE 0 END)::INTEGER
               AS n_items,
           json_extract_string(m, '$."next-cursor"') AS next_cursor
    FROM requests
),
chain AS (
    SELECT harvest_id, 0 AS position, page_id, n_items, next_cursor FROM nodes WHERE cursor = '*'
    UNION ALL
    SELECT n.harvest_id, c.position + 1, n.page_id, n.n_items, n.next_cursor
    FROM chain c JOIN nodes n ON n.harvest_id = c.harvest_id AND n.cursor = c.next_cursor
    WHERE c.next_cursor IS NOT NULL AND c.n_items > 0
)
SELECT harvest_id, position::INTEGER AS position, page_id, n_items FROM chain
