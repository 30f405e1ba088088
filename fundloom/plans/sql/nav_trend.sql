-- The daily NAV of every registered scheme, with the marked market periods.
SELECT amfi_code, scheme_name, date, nav,
    CASE
        WHEN date BETWEEN '2023-04-01' AND '2023-12-31' THEN '2023 Bull Run'
        WHEN date BETWEEN '2024-05-15' AND '2024-06-15' THEN '2024 Correction'
    END AS regime
FROM filled_navs
JOIN cleaned_funds USING (amfi_code)
