-- Items due back from 2019-05-01 to 2019-05-14.
SELECT pharmacy_code, CAST(try_strptime(nextDate, '%Y/%m/%d') AS DATE) AS nextDate, name, hospital, medicine, total_amount, CAST(try_strptime(expiry, '%Y/%m/%d') AS DATE) AS expiry, CAST(try_strptime(czDate, '%Y/%m/%d') AS DATE) AS czDate, tableKey FROM store_items WHERE CAST(try_strptime(nextDate, '%Y/%m/%d') AS DATE) BETWEEN DATE '2019-05-01' AND DATE '2019-05-14'
