-- The index closes that are loaded, without their ids.
SELECT *
FROM (
    SELECT * REPLACE (
        try_cast(regexp_extract(date, '^\d{4}-\d\d-\d\d') AS DATE) AS date,
        if(isfinite(close_value), close_value, NULL) AS close_value
    )
    FROM benchmark_indices
)
WHERE date IS NOT NULL AND index_name IS NOT NULL
