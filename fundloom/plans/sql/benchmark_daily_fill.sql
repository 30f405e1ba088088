-- Each index on every calendar day, filled forward and then backward.
SELECT days.index_name, days.date, coalesce(earlier.close, opening.close) AS close_value,
    CASE
        WHEN earlier.date = days.date THEN 'observed'
        WHEN earlier.date < days.date THEN 'forward'
        WHEN opening.close IS NOT NULL THEN 'backward'
        ELSE 'none'
    END AS fill_kind
FROM (
    SELECT index_name, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM cleaned_indices
    GROUP BY index_name
) AS days
ASOF LEFT JOIN observed_closes AS earlier ON days.index_name = earlier.index_name AND days.date >= earlier.date
LEFT JOIN (SELECT index_name, arg_min(close, date) AS close FROM observed_closes GROUP BY index_name) AS opening
    ON days.index_name = opening.index_name
