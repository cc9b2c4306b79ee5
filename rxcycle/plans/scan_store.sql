-- Store items with typed dates.
SELECT tableKey, CAST(try_strptime(nextDate, '%Y/%m/%d') AS DATE) AS nextDate, pharmacy_code, name, hospital, medicine, total_amount, CAST(try_strptime(expiry, '%Y/%m/%d') AS DATE) AS expiry, CAST(try_strptime(czDate, '%Y/%m/%d') AS DATE) AS czDate FROM store_items
