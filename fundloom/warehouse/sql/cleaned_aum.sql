-- The asset reports that are loaded, without their ids.
SELECT *
FROM (
    SELECT * REPLACE (
        try_cast(regexp_extract(date, '^\d{4}-\d\d-\d\d') AS DATE) AS date,
        if(isfinite(aum_lakh_crore), aum_lakh_crore, NULL) AS aum_lakh_crore,
        if(isfinite(aum_crore), aum_crore, NULL) AS aum_crore
    )
    FROM aum_by_fund_house
)
WHERE date IS NOT NULL AND fund_house IS NOT NULL
