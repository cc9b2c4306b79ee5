-- needs: _claim_steps
-- Rows per pharmacy and day that the store does not cover, branch hospitals excluded.
SELECT pharmacy_code, czDate, count(*) AS n FROM schedule s
WHERE NOT coalesce(regexp_matches(hospital, '分院'), false)
  AND NOT EXISTS (SELECT 1 FROM store_items t WHERE t.pharmacy_code = s.pharmacy_code
                  AND CAST(try_strptime(t.czDate, '%Y/%m/%d') AS DATE) = s.czDate)
GROUP BY pharmacy_code, czDate
