-- One row per element of a successful reply, with its date as sent and as a day.
SELECT * EXCLUDE (element, price), element ->> 'date' AS date,
    if(regexp_full_match(date, '\d\d-\d\d-\d{4}'), try_strptime(date, '%d-%m-%Y')::DATE, NULL) AS day,
    CASE WHEN isfinite(price) AND regexp_full_match(element ->> 'nav', ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN price
    END AS nav
FROM (
    SELECT *, try_cast(element ->> 'nav' AS DOUBLE) AS price
    FROM (SELECT * EXCLUDE (elements), unnest(elements) AS element FROM successful_replies)
)
