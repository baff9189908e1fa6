-- Per valid keyword request, the five matching works (latest versions) with the
-- highest and the five with the lowest lexicon score; ties by DOI.
WITH parsed AS (
    SELECT request_id, keyword, grain, start_date, end_date,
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
    SELECT request_id, ' ' || array_to_string(keyword_tokens, ' ') || ' ' AS phrase, s, e
    FROM parsed
    WHERE coalesce(keyword, '') <> '' AND len(keyword_tokens) > 0 AND s IS NOT NULL AND e IS NOT NULL
      AND (grain IS NULL OR grain IN ('day', 'month', 'year'))
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY doi
            ORDER BY update_date DESC NULLS LAST, landed_at DESC NULLS LAST,
                     source_file DESC NULLS LAST, title DESC NULLS LAST,
                     authors DESC NULLS LAST, abstract DESC NULLS LAST,
                     creation_date DESC NULLS LAST, route DESC NULLS LAST) AS rn
        FROM flat_works
        WHERE doi IS NOT NULL AND doi <> ''
    ) WHERE rn = 1
),
works AS (
    SELECT doi, title,
           CASE WHEN regexp_full_match(creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND substr(creation_date, 1, 4) <> '0000'
                THEN try_cast(creation_date AS DATE) END AS day,
           regexp_extract_all(
               lower(replace(regexp_replace(coalesce(abstract, ''), '</?jats:[^>]*>', '', 'g'),
                             'İ', 'i' || chr(775))), '\p{L}+') AS tokens
    FROM latest
),
scores AS (
    SELECT doi, sum(weight) AS score
    FROM (SELECT doi, unnest(tokens) AS word FROM works) JOIN lexicon USING (word)
    GROUP BY doi
),
hits AS (
    SELECT v.request_id, w.doi, w.title, coalesce(sc.score, 0)::BIGINT AS score
    FROM valid v
    JOIN works w ON w.day BETWEEN v.s AND v.e
                AND position(v.phrase IN ' ' || array_to_string(w.tokens, ' ') || ' ') > 0
    LEFT JOIN scores sc ON sc.doi = w.doi
),
ranked AS (
    SELECT *, 'highest' AS side, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, doi) AS rank
    FROM hits
    UNION ALL
    SELECT *, 'lowest', row_number() OVER (PARTITION BY request_id ORDER BY score, doi) FROM hits
)
SELECT request_id, side, rank::INTEGER AS rank, doi, title, score FROM ranked WHERE rank <= 5
