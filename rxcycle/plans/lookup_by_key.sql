-- needs: _item_exports
-- Store items whose key is named by a parsed export line.
SELECT tableKey, nextDate, pharmacy_code, name, hospital, medicine, total_amount, expiry, czDate
FROM store_items s
WHERE EXISTS (SELECT 1 FROM flat f WHERE f.pharmacy_code_S = s.pharmacy_code
              AND f.tableKey_S = s.tableKey AND f.nextDate_S = s.nextDate)
