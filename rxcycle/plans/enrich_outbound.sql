-- needs: _claim_steps
-- Schedule rows with the package standard of matching slips of the latest snapshot.
, latest AS (
    SELECT o.* FROM outbound_stock o
    WHERE o.snapshot_file = (SELECT max(snapshot_file) FROM outbound_stock p WHERE p.pharmacy_code = o.pharmacy_code)
)
SELECT s.pharmacy_code, s.name, s.mark, s.hospital, s.medicine, s.nextDate, s.total_amount, s.mark2, s.exp,
       CASE WHEN l.pharmacy_code IS NOT NULL THEN l.standard ELSE '' END AS standard, s.czDate
FROM schedule s LEFT JOIN latest l
  ON l.pharmacy_code = s.pharmacy_code AND CAST(try_strptime(l.czDate, '%Y/%m/%d') AS DATE) = s.czDate AND l.medicine = s.medicine
 AND printf('%.2f', l.total_amount) = printf('%.2f', s.total_amount)
