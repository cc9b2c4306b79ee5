-- Dispensing day of each history row, or the pharmacy's earliest.
SELECT row_no, pharmacy_code, coalesce(CAST(try_strptime(czDate, '%Y/%m/%d') AS DATE), min(CAST(try_strptime(czDate, '%Y/%m/%d') AS DATE)) OVER (PARTITION BY pharmacy_code)) AS czDate
FROM schedule_history
