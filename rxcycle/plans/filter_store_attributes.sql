-- Store items equal in four attributes to the item with the smallest key.
WITH probe AS (SELECT * FROM store_items ORDER BY pharmacy_code, tableKey, nextDate LIMIT 1)
SELECT s.tableKey, s.nextDate, s.pharmacy_code, s.name, s.hospital, s.medicine, s.total_amount, s.expiry, s.czDate FROM store_items s, probe p
WHERE s.czDate = p.czDate AND s.name = p.name AND s.hospital = p.hospital AND s.medicine = p.medicine
