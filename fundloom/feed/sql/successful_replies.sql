-- The attempts that brought a JSON object in time, each once, with the name and the elements in it.
SELECT scheme_code, run_date, attempt, fetched_at,
    regexp_replace(coalesce(payload ->> '$.meta.scheme_name', ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
        AS scheme_name,
    payload -> '$.data[*]' AS elements
FROM (SELECT DISTINCT *, if(json_valid(body), body, NULL) AS payload FROM nav_replies)
WHERE http_status < 400 AND attempt BETWEEN 1 AND 3 AND elapsed_ms <= 10000 + 10000 * attempt
    AND json_type(payload) = 'OBJECT'
