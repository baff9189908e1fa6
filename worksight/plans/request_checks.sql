-- Every stored keyword request with its keyword tokens, the first failing
-- check, and its resolved dates and grain when valid.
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
checked AS (
    SELECT *,
           CASE WHEN coalesce(keyword, '') = '' OR coalesce(start_date, '') = ''
                     OR coalesce(end_date, '') = '' THEN 'missing'
                WHEN len(keyword_tokens) = 0 THEN 'no_tokens'
                WHEN s IS NULL OR e IS NULL THEN 'bad_date'
                WHEN grain IS NOT NULL AND grain NOT IN ('day', 'month', 'year') THEN 'bad_grain'
           END AS reason
    FROM parsed
)
SELECT request_id,
       reason IS NULL AS valid,
       reason,
       keyword_tokens,
       CASE WHEN reason IS NULL THEN s END AS start,
       CASE WHEN reason IS NULL THEN e END AS "end",
       CASE WHEN reason IS NULL THEN coalesce(grain, 'day') END AS grain_used
FROM checked
