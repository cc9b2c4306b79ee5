-- History rows outside branch hospitals.
SELECT row_no, pharmacy_code, name, mark, hospital, medicine, nextDate, total_amount, mark2, exp, standard, czDate FROM schedule_history WHERE NOT coalesce(regexp_matches(hospital, '分院'), false)
