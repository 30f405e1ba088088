-- Each investor's holding in each scheme, at the scheme's last NAV.
SELECT investor_id, amfi_code,
    round(sum(if(units > 0, amount_inr, 0)::DECIMAL(28, 6)), 2)::DOUBLE AS purchased_inr,
    round(sum(if(units < 0, amount_inr, 0)::DECIMAL(28, 6)), 2)::DOUBLE AS redeemed_inr,
    round(fsum(units), 6) AS net_units, valued_on, net_units * last_nav AS value_inr
FROM transaction_units
JOIN (SELECT amfi_code, max(date) AS valued_on, arg_max(nav, date) AS last_nav FROM observed_navs GROUP BY amfi_code)
    USING (amfi_code)
WHERE nav IS NOT NULL
GROUP BY investor_id, amfi_code, valued_on, last_nav
