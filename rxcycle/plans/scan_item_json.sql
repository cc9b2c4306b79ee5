-- needs: _item_exports
-- Exported items parsed into attribute columns; truncated or empty lines dropped.
SELECT export_file, line_no, pharmacy_code_S, tableKey_S, nextDate_S, name_S, hospital_S, medicine_S, total_amount_N, expiry_S, czDate_S FROM flat
