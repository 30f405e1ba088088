-- Each fund house's last known figures in each year.
SELECT fund_house, year(date)::INT AS year, max(date) AS date,
    first(aum_lakh_crore ORDER BY date DESC, aum_lakh_crore DESC) FILTER (aum_lakh_crore IS NOT NULL) AS aum_lakh_crore,
    first(aum_crore ORDER BY date DESC, aum_crore DESC) FILTER (aum_crore IS NOT NULL) AS aum_crore,
    first(num_schemes ORDER BY date DESC, num_schemes DESC) FILTER (num_schemes IS NOT NULL) AS num_schemes
FROM cleaned_aum
GROUP BY 1, 2
