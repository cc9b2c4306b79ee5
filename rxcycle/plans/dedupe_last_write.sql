-- needs: _history_keys
-- The winning row of each store key.
SELECT pharmacy_code, tableKey, nextDate, max(row_no) AS row_no FROM history_keys WHERE reason IS NULL GROUP BY ALL
