-- Second-latest distinct dispensing day per pharmacy.
WITH days AS (SELECT DISTINCT pharmacy_code, CAST(try_strptime(czDate, '%Y/%m/%d') AS DATE) AS d FROM schedule_history),
ranked AS (SELECT pharmacy_code, d, row_number() OVER (PARTITION BY pharmacy_code ORDER BY d DESC) AS k
           FROM days WHERE d IS NOT NULL)
SELECT p.pharmacy_code, r.d AS cutoff
FROM (SELECT DISTINCT pharmacy_code FROM schedule_history) p LEFT JOIN ranked r ON r.pharmacy_code = p.pharmacy_code AND r.k = 2
