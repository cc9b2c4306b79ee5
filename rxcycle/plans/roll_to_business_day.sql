-- History due dates rolled to the first open day.
WITH closed AS (
    SELECT DISTINCT CAST(coalesce(try_strptime(hdate, '%Y-%m-%d'), try_strptime(hdate, '%Y/%m/%d')) AS DATE) AS d FROM holidays
), h AS (SELECT row_no, CAST(try_strptime(nextDate, '%Y/%m/%d') AS DATE) AS nextDate FROM schedule_history WHERE CAST(try_strptime(nextDate, '%Y/%m/%d') AS DATE) IS NOT NULL)
SELECT h.row_no, h.nextDate, min(CAST(h.nextDate + CAST(r.k AS INTEGER) AS DATE)) AS rolled
FROM h, range(0, 60) r(k)
WHERE dayofweek(CAST(h.nextDate + CAST(r.k AS INTEGER) AS DATE)) <> 0
  AND CAST(h.nextDate + CAST(r.k AS INTEGER) AS DATE) NOT IN (SELECT d FROM closed WHERE d IS NOT NULL)
GROUP BY h.row_no, h.nextDate
