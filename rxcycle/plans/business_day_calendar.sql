-- Days of 2017-2021 with open flag and first open day on or after.
WITH closed AS (
    SELECT DISTINCT CAST(coalesce(try_strptime(hdate, '%Y-%m-%d'), try_strptime(hdate, '%Y/%m/%d')) AS DATE) AS d FROM holidays
), days AS (SELECT CAST(t.day AS DATE) AS day FROM range(DATE '2017-01-01', DATE '2022-03-01', INTERVAL 1 DAY) t(day)),
flag AS (SELECT day, dayofweek(day) <> 0 AND day NOT IN (SELECT d FROM closed WHERE d IS NOT NULL) AS open FROM days)
SELECT a.day, a.open, min(b.day) AS next_open
FROM flag a JOIN flag b ON b.day >= a.day AND b.day <= a.day + 40 AND b.open
WHERE a.day <= DATE '2021-12-31'
GROUP BY a.day, a.open
