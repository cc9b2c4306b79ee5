-- needs: _claim_steps
-- Items to be collected by a day of December 2020 whose patient has no visit after the item's.
SELECT pharmacy_code, tableKey, CAST(try_strptime(nextDate, '%Y/%m/%d') AS DATE) AS nextDate, name, hospital, medicine, total_amount,
       CAST(try_strptime(expiry, '%Y/%m/%d') AS DATE) AS expiry, CAST(try_strptime(czDate, '%Y/%m/%d') AS DATE) AS czDate
FROM store_items t
WHERE CAST(try_strptime(expiry, '%Y/%m/%d') AS DATE) BETWEEN DATE '2020-12-01' AND DATE '2020-12-31'
  AND NOT EXISTS (SELECT 1 FROM schedule s WHERE s.pharmacy_code = t.pharmacy_code AND s.name = t.name
                  AND s.czDate > CAST(try_strptime(t.czDate, '%Y/%m/%d') AS DATE))
