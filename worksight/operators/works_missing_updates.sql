-- Works whose newest harvested response is newer than their newest stored version.
WITH delivered AS (
    SELECT page_id, update_from, json_extract_string(item, '$.DOI') AS doi
    FROM (
        SELECT page_id, update_from, unnest(json_extract(body, '$.message.items[*]')) AS item
        FROM api_pages
        WHERE http_status = 200 AND body IS NOT NULL
          AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
    )
    WHERE coalesce(json_extract_string(item, '$.DOI'), '') <> ''
),
newest AS (SELECT doi, max(update_from) AS harvested_update FROM delivered GROUP BY doi),
stored AS (SELECT doi, max(update_date) AS stored_update FROM stored_versions GROUP BY doi)
SELECT n.doi, n.harvested_update, min(d.page_id) AS page_id, any_value(s.stored_update) AS stored_update,
       any_value(s.doi) IS NOT NULL AS is_stored
FROM newest n
JOIN delivered d ON d.doi = n.doi AND d.update_from = n.harvested_update
LEFT JOIN stored s ON s.doi = n.doi
WHERE s.stored_update IS NULL OR s.stored_update < n.harvested_update
GROUP BY n.doi, n.harvested_update
