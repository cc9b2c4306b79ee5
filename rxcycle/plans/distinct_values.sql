-- Each pharmacy's distinct dispensing days.
SELECT DISTINCT pharmacy_code, CAST(try_strptime(czDate, '%Y/%m/%d') AS DATE) AS czDate FROM schedule_history WHERE CAST(try_strptime(czDate, '%Y/%m/%d') AS DATE) IS NOT NULL
