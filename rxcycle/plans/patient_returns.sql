-- needs: _claim_steps
-- Each visit with its earliest due date and the patient's next visit at the pharmacy.
SELECT v.pharmacy_code, v.name, v.czDate, v.due, min(n.czDate) AS returned,
       CAST(date_diff('day', v.due, min(n.czDate)) AS INTEGER) AS days_off
FROM (SELECT pharmacy_code, name, czDate, min(nextDate) AS due FROM schedule WHERE name IS NOT NULL GROUP BY ALL) v
LEFT JOIN schedule n ON n.pharmacy_code = v.pharmacy_code AND n.name = v.name AND n.czDate > v.czDate
GROUP BY v.pharmacy_code, v.name, v.czDate, v.due
