-- Per backfill harvest: pages and items reached along its cursor chain, and
-- whether the chain reached the API's empty last page.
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
),
harvests AS (
    SELECT harvest_id, min(update_from) AS update_from, min(update_until) AS update_until
    FROM api_pages WHERE route = 'backfill' GROUP BY harvest_id
),
per_chain AS (
    SELECT harvest_id, count(*) AS n_pages, sum(n_items) AS n_items,
           arg_max(n_items, position) AS last_items, arg_max(next_cursor, position) AS last_cursor
    FROM chain GROUP BY harvest_id
),
status AS (
    SELECT h.harvest_id, h.update_from, h.update_until,
           coalesce(p.n_pages, 0)::INTEGER AS n_pages,
           coalesce(p.n_items, 0)::BIGINT AS n_items,
           coalesce(p.n_pages IS NOT NULL AND p.last_items = 0, false) AS complete,
           CASE WHEN p.n_pages IS NULL THEN '*' ELSE p.last_cursor END AS resume_cursor
    FROM harvests h LEFT JOIN per_chain p USING (harvest_id)
)
SELECT harvest_id, update_from, n_pages, n_items, complete FROM status
