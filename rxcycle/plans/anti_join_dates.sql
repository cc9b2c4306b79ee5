-- needs: _claim_steps
-- Schedule rows on days without any store item of the pharmacy.
SELECT pharmacy_code, name, mark, hospital, medicine, nextDate, total_amount, mark2, exp, standard, czDate FROM schedule s
WHERE NOT EXISTS (SELECT 1 FROM store_items t WHERE t.pharmacy_code = s.pharmacy_code
                  AND CAST(try_strptime(t.czDate, '%Y/%m/%d') AS DATE) = s.czDate)
