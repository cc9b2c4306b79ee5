-- First and last dispensing day per pharmacy.
SELECT pharmacy_code, min(CAST(try_strptime(czDate, '%Y/%m/%d') AS DATE)) AS first_day, max(CAST(try_strptime(czDate, '%Y/%m/%d') AS DATE)) AS last_day FROM schedule_history GROUP BY pharmacy_code
