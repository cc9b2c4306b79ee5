-- Distinct closed days.
SELECT DISTINCT CAST(coalesce(try_strptime(hdate, '%Y-%m-%d'), try_strptime(hdate, '%Y/%m/%d')) AS DATE) AS hdate FROM holidays WHERE coalesce(try_strptime(hdate, '%Y-%m-%d'), try_strptime(hdate, '%Y/%m/%d')) IS NOT NULL
