-- Each history row's store key, from its own dispensing day.
SELECT row_no, strftime(CAST(try_strptime(czDate, '%Y/%m/%d') AS DATE), '%Y/%m/%d') || name || hospital || medicine || printf('%.2f', total_amount) AS tableKey
FROM schedule_history
