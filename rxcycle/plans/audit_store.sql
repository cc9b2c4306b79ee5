-- needs: _claim_steps
-- Every store item against the due dates that the schedule has for its key today.
, keyed AS (
    SELECT pharmacy_code, nextDate,
           strftime(czDate, '%Y/%m/%d') || name || hospital || medicine || printf('%.2f', total_amount) AS tableKey
    FROM schedule
)
SELECT i.pharmacy_code, i.tableKey, i.nextDate,
       CASE WHEN NOT EXISTS (SELECT 1 FROM keyed k WHERE k.pharmacy_code = i.pharmacy_code AND k.tableKey = i.tableKey) THEN 'unclaimed'
            WHEN EXISTS (SELECT 1 FROM keyed k WHERE k.pharmacy_code = i.pharmacy_code AND k.tableKey = i.tableKey
                         AND k.nextDate = CAST(try_strptime(i.nextDate, '%Y/%m/%d') AS DATE)) THEN 'current'
            ELSE 'moved' END AS status,
       (SELECT min(k.nextDate) FROM keyed k WHERE k.pharmacy_code = i.pharmacy_code AND k.tableKey = i.tableKey) AS due
FROM store_items i
