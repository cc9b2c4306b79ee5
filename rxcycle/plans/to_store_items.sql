-- needs: _history_keys
-- Accepted history rows as store items.
SELECT row_no, tableKey, nextDate, pharmacy_code, name, hospital, medicine, total_amount, expiry, czDate FROM history_keys WHERE reason IS NULL
