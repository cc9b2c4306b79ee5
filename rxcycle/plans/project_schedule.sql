-- Store items in the sheet layout.
SELECT pharmacy_code, name, '' AS mark, hospital, medicine, CAST(try_strptime(nextDate, '%Y/%m/%d') AS DATE) AS nextDate, CAST(total_amount AS DOUBLE) AS total_amount, '' AS mark2, CAST(try_strptime(expiry, '%Y/%m/%d') AS DATE) AS exp, '' AS standard, CAST(try_strptime(czDate, '%Y/%m/%d') AS DATE) AS czDate FROM store_items
