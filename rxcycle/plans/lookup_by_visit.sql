-- needs: _claim_steps
-- Store items covering a claim visit.
SELECT tableKey, nextDate, pharmacy_code, name, hospital, medicine, total_amount, expiry, czDate FROM store_items t
WHERE EXISTS (SELECT 1 FROM schedule s WHERE s.name IS NOT NULL AND s.pharmacy_code = t.pharmacy_code
              AND s.czDate = CAST(try_strptime(t.czDate, '%Y/%m/%d') AS DATE) AND s.name = t.name)
