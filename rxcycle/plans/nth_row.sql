-- The history row at 0-based position 10.
SELECT row_no, pharmacy_code, name, mark, hospital, medicine, nextDate, total_amount, mark2, exp, standard, czDate FROM schedule_history ORDER BY row_no LIMIT 1 OFFSET 10
