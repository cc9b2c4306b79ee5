-- needs: _history_keys
-- History rows that cannot be keyed.
SELECT row_no, pharmacy_code, reason FROM history_keys WHERE reason IS NOT NULL
