-- Responses that failed (status other than 200) or do not parse, and whether
-- the same request has a usable response.
WITH marked AS (
    SELECT *, http_status = 200
              AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false)
              AS usable
    FROM api_pages
),
delivered AS (
    SELECT DISTINCT harvest_id, request_cursor, request_offset FROM marked WHERE usable
)
SELECT f.page_id, f.harvest_id, f.http_status,
       CASE WHEN f.http_status = 200 THEN 'unparseable' ELSE 'http' END AS reason,
       EXISTS (SELECT 1 FROM delivered d
               WHERE d.harvest_id IS NOT DISTINCT FROM f.harvest_id
                 AND d.request_cursor IS NOT DISTINCT FROM f.request_cursor
                 AND d.request_offset IS NOT DISTINCT FROM f.request_offset) AS recovered
FROM marked f
WHERE NOT f.usable
