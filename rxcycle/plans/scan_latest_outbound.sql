-- Each pharmacy's latest outbound snapshot.
SELECT pharmacy_code, snapshot_file, line_no, c00, CAST(try_strptime(czDate, '%Y/%m/%d') AS DATE) AS czDate, c02, standard, total_amount, medicine, YJcode
FROM outbound_stock o
WHERE snapshot_file = (SELECT max(snapshot_file) FROM outbound_stock p WHERE p.pharmacy_code = o.pharmacy_code)
