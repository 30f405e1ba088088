-- Whether every word of the expected name is in the name that the latest run returned.
SELECT scheme_code, expected_name, scheme_name AS returned_name,
    list_has_all(
        regexp_extract_all(lower(scheme_name), '[^\pZ\t-\r\x85]+'),
        regexp_extract_all(lower(expected_name), '[^\pZ\t-\r\x85]+')
    ) AS name_matches
FROM deciding_replies
WHERE run_date = (SELECT max(run_date) FROM nav_replies) AND len(elements) > 0
