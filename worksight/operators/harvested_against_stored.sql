-- Per update day: works in usable responses (one per request) against rows
-- stored in the corpus.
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
harvested AS (
    SELECT update_from AS update_date,
           sum(CASE WHEN json_type(m, '$.items') = 'ARRAY' THEN json_array_length(m, '$.items') ELSE 0 END)
               AS page_items
    FROM requests GROUP BY 1
),
stored AS (
    SELECT update_date, count(*) AS corpus_rows FROM flat_works
    WHERE update_date IS NOT NULL GROUP BY 1
),
days AS (
    SELECT update_from AS update_date FROM api_pages WHERE update_from IS NOT NULL
    UNION
    SELECT update_date FROM stored
)
SELECT d.update_date,
       coalesce(h.page_items, 0)::BIGINT AS page_items,
       coalesce(s.corpus_rows, 0)::BIGINT AS corpus_rows,
       (coalesce(s.corpus_rows, 0) - coalesce(h.page_items, 0))::BIGINT AS difference
FROM days d
LEFT JOIN harvested h USING (update_date)
LEFT JOIN stored s USING (update_date)
