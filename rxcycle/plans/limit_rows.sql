-- The first 10000 history rows in sheet order.
SELECT row_no, pharmacy_code, name, mark, hospital, medicine, nextDate, total_amount, mark2, exp, standard, czDate FROM schedule_history ORDER BY row_no LIMIT 10000
