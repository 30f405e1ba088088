-- Every transaction at the NAV of its day.
SELECT investor_id, transaction_date, orders.amfi_code, transaction_type, amount_inr, nav,
    if(transaction_type = 'Redemption', -1, 1) * amount_inr / nav AS units
FROM cleaned_transactions AS orders
LEFT JOIN filled_navs AS navs ON orders.amfi_code = navs.amfi_code AND transaction_date = date
