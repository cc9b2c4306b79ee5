-- The history with typed dates.
SELECT row_no, pharmacy_code, name, mark, hospital, medicine, CAST(try_strptime(nextDate, '%Y/%m/%d') AS DATE) AS nextDate, total_amount,
       mark2, CAST(try_strptime(exp, '%Y/%m/%d') AS DATE) AS exp, standard, CAST(try_strptime(czDate, '%Y/%m/%d') AS DATE) AS czDate
FROM schedule_history
