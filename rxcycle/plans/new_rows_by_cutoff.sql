-- needs: _claim_steps
-- Sheet rows after each pharmacy's second-latest history day, branch hospitals excluded.
, days AS (
    SELECT DISTINCT pharmacy_code, CAST(try_strptime(czDate, '%Y/%m/%d') AS DATE) AS d FROM schedule_history
    WHERE CAST(try_strptime(czDate, '%Y/%m/%d') AS DATE) IS NOT NULL
), ranked AS (
    SELECT pharmacy_code, d, row_number() OVER (PARTITION BY pharmacy_code ORDER BY d DESC) AS k FROM days
), cutoffs AS (SELECT pharmacy_code, d AS cutoff FROM ranked WHERE k = 2)
SELECT pharmacy_code, name, mark, hospital, medicine, strftime(nextDate, '%Y/%m/%d') AS nextDate, printf('%.2f', total_amount) AS total_amount, mark2, strftime(exp, '%Y/%m/%d') AS exp, standard, strftime(czDate, '%Y/%m/%d') AS czDate FROM schedule s JOIN cutoffs c USING (pharmacy_code)
WHERE s.czDate > c.cutoff AND NOT coalesce(regexp_matches(hospital, '分院'), false)
