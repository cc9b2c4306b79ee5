-- History rows dispensed after 2019-06-30.
SELECT row_no, pharmacy_code, name, mark, hospital, medicine, nextDate, total_amount, mark2, exp, standard, czDate FROM schedule_history WHERE CAST(try_strptime(czDate, '%Y/%m/%d') AS DATE) > DATE '2019-06-30'
