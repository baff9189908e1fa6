-- Offsets each daily harvest had to request: 0, then k + 20 while k + 20 is
-- below the last known total-results.
WITH RECURSIVE usable AS (
    SELECT *, json_extract(body, '$.message') AS m
    FROM api_pages
    WHERE route = 'daily' AND http_status = 200 AND body IS NOT NULL
      AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
requests AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY harvest_id, request_cursor, request_offset ORDER BY page_id) AS rn
        FROM usable
    ) WHERE rn = 1
),
totals AS (
    SELECT harvest_id, request_offset AS o,
           TRY_CAST(json_extract(m, '$."total-results"') AS BIGINT) AS t
    FROM requests
    WHERE request_offset >= 0 AND request_offset % 20 = 0
),
harvests AS (SELECT DISTINCT harvest_id FROM api_pages WHERE route = 'daily'),
walk AS (
    SELECT h.harvest_id, 0 AS k, (SELECT t FROM totals x WHERE x.harvest_id = h.harvest_id AND x.o = 0) AS known
    FROM harvests h
    UNION ALL
    SELECT w.harvest_id, w.k + 20,
           coalesce((SELECT t FROM totals x WHERE x.harvest_id = w.harvest_id AND x.o = w.k + 20), w.known)
    FROM walk w
    WHERE w.known IS NOT NULL AND w.k + 20 < w.known
)
SELECT harvest_id, k::INTEGER AS request_offset FROM walk
