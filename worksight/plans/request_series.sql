-- The sentiment series of every valid stored keyword request: per request and
-- period label of its grain, matching dated rows and their mean score.
WITH parsed AS (
    SELECT request_id, keyword, start_date, end_date, grain,
           coalesce(regexp_extract_all(lower(replace(keyword, 'İ', 'i' || chr(775))), '\p{L}+'),
                    []::VARCHAR[]) AS keyword_tokens,
           CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND substr(start_date, 1, 4) <> '0000'
                THEN try_cast(start_date AS DATE) END AS s,
           CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND substr(end_date, 1, 4) <> '0000'
                THEN try_cast(end_date AS DATE) END AS e
    FROM sentiment_requests
),
valid AS (
    SELECT request_id, ' ' || array_to_string(keyword_tokens, ' ') || ' ' AS phrase,
           s, e, coalesce(grain, 'day') AS grain_used
    FROM parsed
    WHERE coalesce(keyword, '') <> '' AND coalesce(start_date, '') <> ''
      AND coalesce(end_date, '') <> '' AND len(keyword_tokens) > 0
      AND s IS NOT NULL AND e IS NOT NULL
      AND (grain IS NULL OR grain IN ('day', 'month', 'year'))
),
texts AS (
    SELECT row_number() OVER () AS rid,
        CASE WHEN regexp_full_match(creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND substr(creation_date, 1, 4) <> '0000'
             THEN try_cast(creation_date AS DATE) END AS day,
        lower(replace(regexp_replace(coalesce(abstract, ''), '</?jats:[^>]*>', '', 'g'),
                      'İ', 'i' || chr(775))) AS src
    FROM flat_works
),
dated AS (
    SELECT rid, day, ' ' || regexp_replace(src, '\P{L}+', ' ', 'g') || ' ' AS line, src
    FROM texts WHERE day IS NOT NULL
),
scores AS (
    SELECT d.rid, coalesce(sum(l.weight), 0) AS score
    FROM (SELECT rid, unnest(regexp_extract_all(src, '\p{L}+')) AS word FROM dated) d
    LEFT JOIN lexicon l ON l.word = d.word
    GROUP BY d.rid
),
hits AS (
    SELECT v.request_id, v.grain_used, d.day, sc.score
    FROM valid v
    JOIN dated d ON d.day BETWEEN v.s AND v.e AND position(v.phrase IN d.line) > 0
    JOIN scores sc ON sc.rid = d.rid
)
SELECT request_id,
       CASE grain_used WHEN 'day' THEN strftime(day, '%Y-%m-%d')
                       WHEN 'month' THEN strftime(day, '%Y-%m')
                       ELSE strftime(day, '%Y') END AS period,
       count(*)::BIGINT AS n_docs,
       avg(score)::DOUBLE AS sentiment
FROM hits
GROUP BY 1, 2
