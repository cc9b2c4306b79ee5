-- History dates normalised to yyyy/MM/dd.
SELECT row_no, strftime(CAST(coalesce(try_strptime(nextDate, '%Y/%m/%d'), try_strptime(nextDate, '%Y-%m-%d')) AS DATE), '%Y/%m/%d') AS nextDate, strftime(CAST(coalesce(try_strptime(exp, '%Y/%m/%d'), try_strptime(exp, '%Y-%m-%d')) AS DATE), '%Y/%m/%d') AS exp, strftime(CAST(coalesce(try_strptime(czDate, '%Y/%m/%d'), try_strptime(czDate, '%Y-%m-%d')) AS DATE), '%Y/%m/%d') AS czDate
FROM schedule_history
