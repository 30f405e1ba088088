-- The stored daily NAVs.
SELECT amfi_code, date, nav FROM filled_navs
