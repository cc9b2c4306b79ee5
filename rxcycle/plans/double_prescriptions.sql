-- needs: _claim_steps, _supplies
-- Pairs of supplies from different hospitals, counted day by day.
, days_covered AS (
    SELECT pharmacy_code, name, medicine, hospital, czDate, CAST(czDate + CAST(d.k AS INTEGER) AS DATE) AS day
    FROM (SELECT pharmacy_code, name, medicine, hospital, czDate, max(days) AS days FROM supplies
          WHERE hospital IS NOT NULL GROUP BY ALL) s, range(0, 400) d(k)
    WHERE d.k < s.days
)
SELECT a.pharmacy_code, a.name, a.medicine, a.hospital AS first_hospital, a.czDate AS first_date,
       b.hospital AS second_hospital, b.czDate AS second_date, CAST(count(*) AS INTEGER) AS overlap_days
FROM days_covered a JOIN days_covered b USING (pharmacy_code, name, medicine, day)
WHERE a.hospital <> b.hospital AND (a.czDate < b.czDate OR (a.czDate = b.czDate AND a.hospital < b.hospital))
GROUP BY ALL
