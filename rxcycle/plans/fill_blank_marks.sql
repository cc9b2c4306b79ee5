-- History with missing marks as empty text.
SELECT row_no, pharmacy_code, name, coalesce(mark, '') AS mark, hospital, medicine, nextDate, total_amount, coalesce(mark2, '') AS mark2, exp, coalesce(standard, '') AS standard, czDate FROM schedule_history
