-- needs: _history_keys, _claim_steps
-- Sheet rows for visits the store still lacks after loading the history.
SELECT pharmacy_code, name, mark, hospital, medicine, strftime(nextDate, '%Y/%m/%d') AS nextDate,
       printf('%.2f', total_amount) AS total_amount, mark2, strftime(exp, '%Y/%m/%d') AS exp, standard, strftime(czDate, '%Y/%m/%d') AS czDate
FROM schedule s
WHERE NOT coalesce(regexp_matches(hospital, '分院'), false)
  AND NOT EXISTS (SELECT 1 FROM new_store t WHERE t.pharmacy_code = s.pharmacy_code
                  AND CAST(try_strptime(t.czDate, '%Y/%m/%d') AS DATE) = s.czDate AND t.name = s.name)
