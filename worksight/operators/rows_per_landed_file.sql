-- Per landed file: least route, stored rows and last landing time.
SELECT source_file, min(route) AS route, count(*)::BIGINT AS n_rows, max(landed_at) AS last_landed_at
FROM flat_works
GROUP BY source_file
